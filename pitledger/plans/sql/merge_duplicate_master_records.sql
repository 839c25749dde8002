-- uses: external_ids
WITH RECURSIVE ties AS (
    SELECT a.equip_id AS one, b.equip_id AS other
    FROM external_ids a JOIN external_ids b USING (name_key, ext_id)
), reached AS (
    SELECT one, other FROM ties
    UNION
    SELECT reached.one, ties.other FROM reached JOIN ties ON ties.one = reached.other
), grouped AS (
    SELECT 'equipment' AS kind, one AS retired_id, min(other) AS kept_id FROM reached GROUP BY one
    UNION ALL
    SELECT 'unit', a.unit_id, min(b.unit_id)
    FROM units a
    JOIN units b ON a.type_code = b.type_code
        AND lower(rtrim(a.unit_name, ' ')) = lower(rtrim(b.unit_name, ' '))
    GROUP BY a.unit_id
), cells AS (
    SELECT 'unit' AS kind, unnest([source_unit_id, dest_unit_id, crusher_unit_id]) AS retired_id,
        true AS in_movements
    FROM movements
    UNION ALL SELECT 'equipment', unnest([haul_equip_id, load_equip_id]), true FROM movements
    UNION ALL SELECT 'unit', parent_id, false FROM units
    UNION ALL SELECT 'unit', unit_id, false FROM unit_attrs
    UNION ALL SELECT 'unit', unit_id, false FROM line_items
    UNION ALL SELECT 'unit', unit_id, false FROM item_measures
)
SELECT kind, retired_id, kept_id,
    count(*) FILTER (in_movements) AS movement_refs,
    count(*) FILTER (NOT in_movements) AS master_refs
FROM grouped LEFT JOIN cells USING (kind, retired_id)
WHERE retired_id <> kept_id
GROUP BY ALL
