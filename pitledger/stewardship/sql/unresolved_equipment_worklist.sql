-- uses: flagged_movements, resolve_equipment, external_ids
WITH resolved AS (FROM flagged_movements JOIN resolve_equipment USING (movement_id)),
misses AS (
    SELECT 'haul' AS machine_role, lower(rtrim(haul_name, ' ')) AS name_key, haul_ext_id AS ext_id
    FROM resolved WHERE haul_equip_id IS NULL
    UNION ALL
    SELECT 'load', lower(rtrim(load_name, ' ')), load_ext_id
    FROM resolved WHERE load_equip_id IS NULL
)
SELECT machine_role, name_key, ext_id,
    CASE
        WHEN name_key IS NULL OR ext_id IS NULL THEN 'incomplete'
        WHEN name_key IN (SELECT lower(rtrim(equip_name, ' ')) FROM equipment) THEN 'id_mismatch'
        ELSE 'unknown_name'
    END AS cause,
    count(*) AS loads,
    (SELECT min(equip_id) FROM external_ids e WHERE e.ext_id = misses.ext_id) AS suggested_equip_id
FROM misses
WHERE name_key IS NOT NULL OR ext_id IS NOT NULL
GROUP BY machine_role, name_key, ext_id
