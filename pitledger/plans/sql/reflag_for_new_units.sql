WITH new_units AS (SELECT unit_id FROM units WHERE created_at >= TIMESTAMP '2024-03-01'),
as_if_flagged AS (
    SELECT * REPLACE (1 AS is_required) FROM movements WHERE is_required IS DISTINCT FROM 1
), affected AS (
    SELECT movement_id
    FROM (WITH movements AS (FROM as_if_flagged) SELECT * FROM ($routed_movements))
    WHERE source_unit_id IN (FROM new_units) OR dest_unit_id IN (FROM new_units)
)
SELECT m.movement_id, if(a.movement_id IS NULL, is_required, 1) AS is_required,
    a.movement_id IS NOT NULL AS reflagged
FROM movements m LEFT JOIN affected a ON a.movement_id = m.movement_id
