-- uses: folded_aliases, named_units
WITH targets AS (
    SELECT alias_key, count(DISTINCT unit_id) AS target_units, min(unit_id) AS target_id
    FROM folded_aliases LEFT JOIN named_units ON name_key = unit_key
    GROUP BY alias_key
), mentions AS (
    SELECT movement_id, lower(rtrim(source_name, ' ')) AS name_key FROM movements
    UNION
    SELECT movement_id, lower(rtrim(dest_name, ' ')) FROM movements
)
SELECT alias_key,
    (SELECT count(*) FROM folded_aliases f WHERE f.alias_key = t.alias_key) AS stored_rows,
    target_units,
    CASE
        WHEN target_units = 0 THEN 'dangling'
        WHEN target_units > 1 THEN 'ambiguous'
        WHEN EXISTS (FROM named_units WHERE name_key = alias_key AND unit_id <> target_id)
            THEN 'shadowing'
        ELSE 'ok'
    END AS status,
    (SELECT count(*) FROM mentions WHERE name_key = alias_key) AS uses
FROM targets t
