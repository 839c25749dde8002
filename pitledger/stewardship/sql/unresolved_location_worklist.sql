-- uses: routed_movements, named_units, aliased_units
WITH misses AS (
    SELECT 'source' AS side, lower(rtrim(source_name, ' ')) AS name_key, tonnes, recorded_at
    FROM routed_movements WHERE source_name IS NOT NULL AND source_unit_id IS NULL
    UNION ALL
    SELECT 'destination', lower(rtrim(dest_name, ' ')), tonnes, recorded_at
    FROM routed_movements WHERE dest_name IS NOT NULL AND dest_unit_id IS NULL
)
SELECT side, name_key,
    CASE
        WHEN side = 'destination' AND name_key IN (
            SELECT name_key FROM named_units UNION SELECT name_key FROM aliased_units
        ) THEN 'wrong_type'
        WHEN name_key IN (SELECT lower(rtrim(alias_name, ' ')) FROM aliases) THEN 'dangling_alias'
        ELSE 'unknown'
    END AS cause,
    count(*) AS loads,
    CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes,
    min(recorded_at) AS first_seen,
    max(recorded_at) AS last_seen
FROM misses
GROUP BY side, name_key
