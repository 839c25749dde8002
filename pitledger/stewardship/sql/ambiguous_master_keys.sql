-- uses: named_units, external_ids
SELECT kind, lookup_key, count(DISTINCT id) AS candidates, min(id) AS chosen_id
FROM (
    SELECT 'unit' AS kind, name_key AS lookup_key, unit_id AS id FROM named_units
    UNION ALL
    SELECT 'crusher', CAST(parent_id AS VARCHAR), unit_id FROM units WHERE type_code = 8
    UNION ALL
    SELECT 'equipment', name_key || '#' || ext_id, equip_id FROM external_ids
    UNION ALL
    SELECT 'vocab', family_code || '#' || lower(rtrim(label, ' ')), entry_id FROM vocab
)
WHERE lookup_key IS NOT NULL
GROUP BY ALL
HAVING candidates > 1
