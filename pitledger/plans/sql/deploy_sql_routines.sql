-- uses: stored_dig_zones
SELECT movement_id, c.shift_id, c.shift_date, c.shift_name,
    left(string_split(source_name, '_')[4], 2) AS material_code,
    string_split(dest_name, '~')[1] AS dest_stem,
    found_zone_id AS zone_id
FROM movements m
JOIN stored_dig_zones USING (movement_id)
LEFT JOIN shift_calendar c ON c.start_ts <= m.recorded_at AND m.recorded_at < c.end_ts
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY c.start_ts) = 1
