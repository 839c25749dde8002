-- uses: folded_aliases, named_units
WITH RECURSIVE links AS (SELECT DISTINCT * FROM folded_aliases WHERE unit_key IS NOT NULL),
reached (alias_key, name_key, hops) USING KEY (alias_key, name_key) AS (
    SELECT alias_key, unit_key, 1 FROM links
    UNION ALL
    SELECT r.alias_key, l.unit_key, r.hops + 1
    FROM reached r
    JOIN links l ON l.alias_key = r.name_key
    ANTI JOIN recurring.reached seen ON seen.alias_key = r.alias_key AND seen.name_key = l.unit_key
)
SELECT alias_key, if(unit_id IS NULL, NULL, hops) AS hops, unit_id
FROM reached LEFT JOIN named_units USING (name_key)
QUALIFY row_number() OVER (
    PARTITION BY alias_key ORDER BY unit_id IS NULL, reached.hops, unit_id
) = 1
