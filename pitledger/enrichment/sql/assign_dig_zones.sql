-- uses: resolve_sources, cleanse_shots, unit_ancestors, build_zone_ranges
WITH numbered AS (
    SELECT movement_id, source_unit_id,
        if(regexp_full_match(left(shot, 5), ' *[+-]?[0-9]+ *'),
            TRY_CAST(left(shot, 5) AS INTEGER), NULL) AS shot_number
    FROM resolve_sources JOIN cleanse_shots USING (movement_id)
), zoned AS (
    SELECT movement_id, shot_number, (
        SELECT min(r.zone_id)
        FROM unit_ancestors a JOIN build_zone_ranges r USING (operation_id, pit_id)
        WHERE a.unit_id = source_unit_id AND shot_number BETWEEN r.start_shot AND r.end_shot
    ) AS zone_id
    FROM numbered
)
SELECT *, (
    SELECT min(v.entry_id)
    FROM measure_attrs a
    JOIN vocab v ON lower(rtrim(v.label, ' ')) = lower(rtrim(a.zone_label, ' '))
    WHERE a.zone_id = zoned.zone_id AND v.family_code = 14
) AS zone_attr_id
FROM zoned
