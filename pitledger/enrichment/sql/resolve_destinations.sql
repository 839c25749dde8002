-- uses: flagged_movements, named_units, aliased_units, destination_types
WITH found AS (
    SELECT movement_id,
        (SELECT min(unit_id) FROM aliased_units JOIN destination_types USING (type_code)
            WHERE name_key = lower(rtrim(dest_name, ' '))) AS by_alias,
        (SELECT min(unit_id) FROM named_units JOIN destination_types USING (type_code)
            WHERE name_key = lower(rtrim(dest_name, ' '))) AS by_name
    FROM flagged_movements
)
SELECT movement_id, coalesce(by_alias, by_name) AS dest_unit_id,
    CASE WHEN by_alias IS NOT NULL THEN 'alias' WHEN by_name IS NOT NULL THEN 'direct' END AS tier
FROM found
