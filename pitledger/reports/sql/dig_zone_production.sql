-- uses: standing_movements, assign_dig_zones, assign_shifts, unit_ancestors
WITH weekly AS (
    SELECT pit_id, zone_attr_id, CAST(date_trunc('week', shift_date) AS DATE) AS week_start,
        label AS zone_label, count(*) AS loads, count(DISTINCT shot_number) AS shots,
        CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes
    FROM standing_movements
    JOIN assign_dig_zones USING (movement_id)
    JOIN assign_shifts USING (movement_id)
    JOIN unit_ancestors ON unit_id = source_unit_id
    JOIN vocab ON entry_id = zone_attr_id
    WHERE shift_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CAST(sum(tonnes) OVER (PARTITION BY pit_id, zone_attr_id ORDER BY week_start)
        AS DECIMAL(18, 2)) AS tonnes_to_date
FROM weekly
