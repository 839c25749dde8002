-- uses: standing_movements
WITH RECURSIVE links AS (
    SELECT DISTINCT source_unit_id, dest_unit_id
    FROM standing_movements
    WHERE source_unit_id IS NOT NULL AND dest_unit_id IS NOT NULL
), reached (unit_id, hops, plant_unit_id) USING KEY (unit_id) AS (
    SELECT unit_id, 0, unit_id FROM units WHERE type_code IN (12, 13, 20, 28)
    UNION ALL
    SELECT source_unit_id, min(r.hops) + 1, min(r.plant_unit_id)
    FROM reached r
    JOIN links ON dest_unit_id = r.unit_id
    ANTI JOIN recurring.reached seen ON seen.unit_id = source_unit_id
    GROUP BY source_unit_id
)
SELECT unit_id, hops, plant_unit_id
FROM (SELECT source_unit_id AS unit_id FROM links UNION SELECT dest_unit_id FROM links)
LEFT JOIN reached USING (unit_id)
