-- uses: latest_deliveries
WITH changes AS (
    SELECT * EXCLUDE (delivery_id, landed_at) FROM latest_deliveries
    EXCEPT
    SELECT movement_id, dump_id, recorded_at, source_site, source_name, dest_name, haul_name,
        haul_ext_id, load_name, load_ext_id, is_active, shot, tonnes, remark
    FROM movements
)
SELECT *, 'unchanged' AS merge_action FROM movements ANTI JOIN changes USING (movement_id)
UNION ALL BY NAME
SELECT c.*, 1 AS is_required,
    m.* EXCLUDE (movement_id, dump_id, recorded_at, source_site, source_name, dest_name, haul_name,
        haul_ext_id, load_name, load_ext_id, is_active, shot, tonnes, remark, is_required),
    if(m.movement_id IS NULL, 'inserted', 'updated') AS merge_action
FROM changes c LEFT JOIN movements m ON m.movement_id = c.movement_id
