-- uses: release_decisions
SELECT * EXCLUDE (released) FROM release_decisions WHERE released
