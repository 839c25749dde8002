SELECT m.movement_id,
    if(m.is_required = 1, c.shift_id, m.shift_id) AS shift_id,
    if(m.is_required = 1 OR m.shift_date IS NULL, c.shift_date, m.shift_date) AS shift_date,
    if(m.is_required = 1 OR m.shift_name IS NULL, c.shift_name, m.shift_name) AS shift_name
FROM movements m
LEFT JOIN shift_calendar c ON c.start_ts <= m.recorded_at AND m.recorded_at < c.end_ts
QUALIFY row_number() OVER (PARTITION BY m.movement_id ORDER BY c.start_ts) = 1
