-- uses: flagged_movements, apply_ore_spotting, named_units, aliased_units
WITH found AS (
    SELECT movement_id,
        (SELECT min(unit_id) FROM aliased_units
            WHERE name_key = lower(rtrim(source_name, ' '))) AS by_alias,
        (SELECT min(unit_id) FROM named_units
            WHERE name_key = lower(rtrim(source_name, ' '))) AS by_name,
        (SELECT min(unit_id) FROM named_units
            WHERE name_key = lower(rtrim(spotted_name, ' '))) AS by_spotting
    FROM flagged_movements JOIN apply_ore_spotting USING (movement_id)
)
SELECT movement_id, coalesce(by_alias, by_name, by_spotting) AS source_unit_id,
    CASE
        WHEN by_alias IS NOT NULL THEN 'alias'
        WHEN by_name IS NOT NULL THEN 'direct'
        WHEN by_spotting IS NOT NULL THEN 'spotted'
    END AS tier
FROM found
