-- uses: routed_movements, resolve_equipment
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY load_equip_id ORDER BY recorded_at, movement_id) AS place,
        row_number() OVER (
            PARTITION BY load_equip_id, source_unit_id ORDER BY recorded_at, movement_id
        ) AS place_at_source
    FROM routed_movements JOIN resolve_equipment USING (movement_id)
    WHERE recorded_at IS NOT NULL AND load_equip_id IS NOT NULL AND source_unit_id IS NOT NULL
)
SELECT load_equip_id,
    CAST(row_number() OVER (PARTITION BY load_equip_id ORDER BY min(place)) AS INTEGER) AS run_no,
    source_unit_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
    count(*) AS loads, count(DISTINCT haul_equip_id) AS trucks,
    CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes
FROM ranked
GROUP BY load_equip_id, source_unit_id, place - place_at_source
