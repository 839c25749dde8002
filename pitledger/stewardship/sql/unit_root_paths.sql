WITH RECURSIVE descent AS (
    SELECT unit_id, if(parent_id IS NULL, 'rooted', 'orphaned') AS status, unit_id AS top_unit_id,
        0 AS depth, CAST(unit_id AS VARCHAR) AS id_path
    FROM units
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT unit_id FROM units)
    UNION ALL
    SELECT u.unit_id, status, top_unit_id, depth + 1, id_path || '/' || u.unit_id
    FROM descent d JOIN units u ON u.parent_id = d.unit_id
)
SELECT unit_id, coalesce(status, 'cyclic') AS status, top_unit_id, depth, id_path
FROM units LEFT JOIN descent USING (unit_id)
