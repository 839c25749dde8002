-- uses: resolve_equipment
WITH model_attrs AS (SELECT equip_id, unnest(type_attrs) AS attr FROM equipment)
SELECT movement_id, load_equip_id,
    (SELECT min(v.entry_id)
        FROM equipment e
        JOIN vocab v ON lower(rtrim(v.label, ' ')) = lower(rtrim(e.equip_name, ' '))
        WHERE e.equip_id = load_equip_id) AS load_attr_id,
    (SELECT min(v.entry_id)
        FROM model_attrs a
        JOIN vocab v ON lower(rtrim(v.label, ' ')) = lower(rtrim(a.attr.label, ' '))
        WHERE a.equip_id = load_equip_id AND a.attr.attr_code = 1 AND v.family_code = 7
    ) AS smex_attr_id
FROM resolve_equipment
