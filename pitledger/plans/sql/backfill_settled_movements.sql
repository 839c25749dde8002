-- uses: stored_dig_zones, spotted_dump_verdicts
WITH judged AS (
    SELECT m.*,
        coalesce(m.zone_id, if(
            regexp_full_match(shot, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
            found_zone_id, NULL
        )) AS new_zone_id,
        CASE
            WHEN v.description IS NULL OR m.dump_id IS NULL THEN NULL
            WHEN d.verdict IS NOT NULL THEN lower(d.verdict)
            WHEN contains(lower(v.description), 'waste') THEN 'waste'
            ELSE 'ore'
        END AS material
    FROM movements m
    JOIN stored_dig_zones USING (movement_id)
    LEFT JOIN vocab v ON v.entry_id = m.source_category_id AND v.family_code = 1
    LEFT JOIN spotted_dump_verdicts d ON d.dump_id = m.dump_id
    WHERE is_required IS DISTINCT FROM 1
), filled AS (
    SELECT *,
        coalesce(zone_attr_id, (
            SELECT min(v.entry_id)
            FROM measure_attrs a
            JOIN vocab v ON lower(rtrim(v.label, ' ')) = lower(rtrim(a.zone_label, ' '))
            WHERE a.zone_id = new_zone_id AND v.family_code = 14
        )) AS new_zone_attr_id,
        coalesce(ore_waste_id, (
            SELECT min(entry_id) FROM vocab
            WHERE family_code = 15 AND lower(rtrim(label, ' ')) = material
        )) AS new_ore_waste_id
    FROM judged
)
SELECT movement_id, source_unit_id, source_category_id, shot,
    new_zone_id AS zone_id, new_zone_attr_id AS zone_attr_id, new_ore_waste_id AS ore_waste_id,
    (list_count([new_zone_id, new_zone_attr_id, new_ore_waste_id])
        - list_count([filled.zone_id, filled.zone_attr_id, filled.ore_waste_id]))::INTEGER
        AS filled_columns
FROM filled
