-- uses: routed_movements, cleanse_shots, assign_dig_zones, unit_ancestors, build_zone_ranges
WITH explained AS (
    SELECT source_unit_id, tonnes,
        CASE
            WHEN m.shot IS NULL THEN 'no_shot'
            WHEN c.shot IS NULL THEN 'not_numeric'
            WHEN shot_number IS NULL THEN 'not_whole'
            WHEN a.operation_id IS NULL THEN 'no_ancestry'
            WHEN NOT EXISTS (
                FROM build_zone_ranges r
                WHERE r.operation_id = a.operation_id AND r.pit_id = a.pit_id
            ) THEN 'no_ranges'
            WHEN NOT EXISTS (
                FROM build_zone_ranges r
                WHERE r.operation_id = a.operation_id AND r.pit_id = a.pit_id
                    AND shot_number BETWEEN r.start_shot AND r.end_shot
            ) THEN 'outside_ranges'
            ELSE 'range_without_zone'
        END AS reason
    FROM routed_movements m
    JOIN cleanse_shots c USING (movement_id)
    JOIN assign_dig_zones z USING (movement_id)
    LEFT JOIN unit_ancestors a ON a.unit_id = source_unit_id
    WHERE source_type = 4 AND z.zone_id IS NULL
)
SELECT source_unit_id, reason, count(*) AS loads,
    CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes
FROM explained
GROUP BY ALL
