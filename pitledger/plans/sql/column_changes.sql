-- uses: enrich_movements
WITH old_cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM movements)
    UNPIVOT INCLUDE NULLS (
        old_value FOR column_name IN (COLUMNS(* EXCLUDE (movement_id, is_required)))
    )
), new_cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM enrich_movements)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (movement_id))))
)
SELECT CAST(movement_id AS BIGINT) AS movement_id, is_required = '1' AS flagged,
    column_name, old_value, new_value
FROM old_cells JOIN new_cells USING (movement_id, column_name)
WHERE column_name NOT IN ('dump_id', 'recorded_at', 'source_site', 'source_name', 'dest_name',
    'haul_name', 'haul_ext_id', 'load_name', 'load_ext_id', 'is_active', 'tonnes', 'remark')
