-- uses: named_units, unit_ancestors, build_zone_ranges
WITH asked AS (
    SELECT DISTINCT u.unit_id, m.shot,
        if(regexp_full_match(left(m.shot, 5), ' *[+-]?[0-9]+ *'),
            TRY_CAST(left(m.shot, 5) AS INTEGER), NULL) AS shot_number
    FROM movements m JOIN named_units u ON u.name_key = lower(rtrim(m.source_name, ' '))
    WHERE m.shot IS NOT NULL
)
SELECT unit_id, shot, (
    SELECT min(r.zone_id)
    FROM unit_ancestors a JOIN build_zone_ranges r USING (operation_id, pit_id)
    WHERE a.unit_id = asked.unit_id AND shot_number BETWEEN r.start_shot AND r.end_shot
) AS zone_id
FROM asked
