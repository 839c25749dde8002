-- uses: standing_movements
WITH RECURSIVE branches AS (
    SELECT unit_id, unit_id AS member_id FROM units
    UNION
    SELECT b.unit_id, u.unit_id FROM branches b JOIN units u ON u.parent_id = b.member_id
), leaving AS (
    SELECT unit_id, movement_id, tonnes
    FROM branches JOIN standing_movements ON source_unit_id = member_id
), entering AS (
    SELECT unit_id, movement_id, tonnes
    FROM branches JOIN standing_movements ON dest_unit_id = member_id
), totals AS (
    SELECT unit_id,
        sum(e.tonnes) FILTER (l.movement_id IS NULL) AS tonnes_in,
        sum(l.tonnes) FILTER (e.movement_id IS NULL) AS tonnes_out,
        sum(l.tonnes) FILTER (e.movement_id IS NOT NULL) AS tonnes_within
    FROM leaving l FULL JOIN entering e USING (unit_id, movement_id)
    GROUP BY ALL
)
SELECT unit_id, branch_units,
    CAST(coalesce(tonnes_in, 0) AS DECIMAL(18, 2)) AS tonnes_in,
    CAST(coalesce(tonnes_out, 0) AS DECIMAL(18, 2)) AS tonnes_out,
    CAST(coalesce(tonnes_within, 0) AS DECIMAL(18, 2)) AS tonnes_within
FROM (SELECT unit_id, count(*) AS branch_units FROM branches GROUP BY unit_id)
LEFT JOIN totals USING (unit_id)
