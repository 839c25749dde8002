-- uses: unit_ancestors, build_zone_ranges
WITH numbered AS (
    SELECT movement_id, source_unit_id,
        if(regexp_full_match(left(shot, 5), ' *[+-]?[0-9]+ *'),
            TRY_CAST(left(shot, 5) AS INTEGER), NULL) AS shot_number
    FROM movements
)
SELECT movement_id, (
    SELECT min(r.zone_id)
    FROM unit_ancestors a JOIN build_zone_ranges r USING (operation_id, pit_id)
    WHERE a.unit_id = source_unit_id AND shot_number BETWEEN r.start_shot AND r.end_shot
) AS found_zone_id
FROM numbered
