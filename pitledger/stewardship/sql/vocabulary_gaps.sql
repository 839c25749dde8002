-- uses: external_ids
WITH smex AS (
    SELECT equip_id, equip_name, attr.label AS label
    FROM (SELECT *, unnest(type_attrs) AS attr FROM equipment)
    WHERE attr.attr_code = 1
), loaders AS (
    SELECT equip_id FROM smex
    UNION SELECT (
        SELECT min(equip_id) FROM external_ids
        WHERE name_key = lower(rtrim(load_name, ' ')) AND ext_id = load_ext_id
    ) FROM movements
), categories AS (
    FROM unit_attrs WHERE lower(rtrim(attr_name, ' ')) = 'designated category'
), uses (kind, label) AS (
    SELECT 'loader', equip_name FROM equipment SEMI JOIN loaders USING (equip_id)
    UNION ALL SELECT 'smex', label FROM smex
    UNION ALL SELECT 'source_category', label FROM categories
    UNION ALL SELECT 'dest_category', label FROM categories JOIN units USING (unit_id)
        WHERE type_code IN (5, 6, 7, 12, 13, 20, 28, 33)
    UNION ALL SELECT 'dig_zone', zone_label FROM measure_attrs WHERE attr_code = 7
), entries (kind, label) AS (
    SELECT 'loader', label FROM vocab
    UNION ALL SELECT 'smex', label FROM vocab WHERE family_code = 7
    UNION ALL SELECT 'source_category', label FROM vocab
        WHERE lower(rtrim(family_name, ' ')) = 'source category'
    UNION ALL SELECT 'dest_category', label FROM vocab
        WHERE lower(rtrim(family_name, ' ')) = 'destination category'
    UNION ALL SELECT 'dig_zone', label FROM vocab WHERE family_code = 14
)
SELECT kind, lower(rtrim(label, ' ')) AS label_key, count(*) AS records
FROM uses u
ANTI JOIN entries e ON e.kind = u.kind AND lower(rtrim(e.label, ' ')) = lower(rtrim(u.label, ' '))
WHERE label IS NOT NULL
GROUP BY ALL
