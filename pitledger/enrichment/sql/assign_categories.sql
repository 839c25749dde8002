-- uses: routed_movements
WITH designated AS (
    SELECT a.unit_id, v.entry_id, lower(rtrim(v.family_name, ' ')) AS family_key
    FROM unit_attrs a JOIN vocab v ON lower(rtrim(v.label, ' ')) = lower(rtrim(a.label, ' '))
    WHERE lower(rtrim(a.attr_name, ' ')) = 'designated category'
)
SELECT movement_id,
    (SELECT min(entry_id) FROM designated
        WHERE unit_id = source_unit_id AND family_key = 'source category') AS source_category_id,
    (SELECT min(entry_id) FROM designated
        WHERE unit_id = dest_unit_id AND family_key = 'destination category') AS dest_category_id
FROM routed_movements
