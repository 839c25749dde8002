-- uses: flagged_movements, assign_shifts
SELECT CAST(recorded_at AS DATE) AS recorded_date, cause, count(*) AS loads,
    CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes,
    min(recorded_at) AS first_seen, max(recorded_at) AS last_seen
FROM (
    SELECT *,
        CASE
            WHEN recorded_at IS NULL THEN 'no_time'
            WHEN EXISTS (FROM shift_calendar WHERE start_ts <= recorded_at AND recorded_at < end_ts)
                THEN 'no_shift_id'
            ELSE 'no_calendar_row'
        END AS cause
    FROM flagged_movements JOIN assign_shifts USING (movement_id)
    WHERE shift_id IS NULL
)
GROUP BY ALL
