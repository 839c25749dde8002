-- uses: release_decisions
SELECT * EXCLUDE (source_key, scenario_code, tonnes) RENAME (released AS is_valid)
FROM release_decisions
