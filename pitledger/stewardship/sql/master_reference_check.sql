WITH pointers (link, missing_id, target) AS (
    SELECT 'units.parent_id', parent_id, 'unit' FROM units
    UNION ALL SELECT 'unit_attrs.unit_id', unit_id, 'unit' FROM unit_attrs
    UNION ALL SELECT 'line_items.unit_id', unit_id, 'unit' FROM line_items
    UNION ALL SELECT 'item_measures.unit_id', unit_id, 'unit' FROM item_measures
    UNION ALL SELECT 'movements.source_unit_id', source_unit_id, 'unit' FROM movements
    UNION ALL SELECT 'movements.dest_unit_id', dest_unit_id, 'unit' FROM movements
    UNION ALL SELECT 'movements.crusher_unit_id', crusher_unit_id, 'unit' FROM movements
    UNION ALL SELECT 'item_measures.item_id', item_id, 'item' FROM item_measures
    UNION ALL SELECT 'measure_attrs.measure_id', measure_id, 'measure' FROM measure_attrs
), records (missing_id, target) AS (
    SELECT unit_id, 'unit' FROM units
    UNION ALL SELECT item_id, 'item' FROM line_items
    UNION ALL SELECT measure_id, 'measure' FROM item_measures
)
SELECT link, missing_id, count(*) AS referring_rows
FROM pointers ANTI JOIN records USING (missing_id, target)
WHERE missing_id IS NOT NULL
GROUP BY ALL
