-- uses: standing_movements, classify_movements, resolve_equipment
WITH routes AS (
    SELECT movement_class, source_unit_id, dest_unit_id, count(*) AS loads,
        CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes,
        count(DISTINCT haul_equip_id) AS trucks
    FROM standing_movements
    JOIN classify_movements USING (movement_id)
    JOIN resolve_equipment USING (movement_id)
    WHERE movement_class IS NOT NULL
    GROUP BY ALL
)
SELECT movement_class,
    CAST(row_number() OVER (
        PARTITION BY movement_class ORDER BY tonnes DESC, source_unit_id, dest_unit_id
    ) AS INTEGER) AS route_rank,
    * EXCLUDE (movement_class)
FROM routes
QUALIFY route_rank <= 20
