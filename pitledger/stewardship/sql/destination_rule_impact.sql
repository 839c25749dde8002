-- uses: routed_movements, validate_movements
-- Types 33 and 41 form the same classes, so admitting 41 equals relabelling it as 33.
WITH relabelled AS (SELECT * REPLACE (if(type_code = 41, 33, type_code) AS type_code) FROM units),
proposed AS (
    WITH units AS (FROM relabelled)
    SELECT * FROM ($resolve_destinations) JOIN ($validate_movements) USING (movement_id)
)
SELECT coalesce(v.movement_class, 'unclassified') AS old_class,
    coalesce(p.movement_class, 'unclassified') AS new_class,
    count(*) AS loads,
    CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes,
    count(*) FILTER (m.dest_unit_id IS DISTINCT FROM p.dest_unit_id) AS dest_changed,
    count(*) FILTER (v.is_valid) AS old_valid,
    count(*) FILTER (p.is_valid) AS new_valid
FROM routed_movements m
JOIN validate_movements v USING (movement_id)
JOIN proposed p USING (movement_id)
GROUP BY ALL
