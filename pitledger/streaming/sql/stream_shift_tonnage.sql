-- uses: latest_deliveries
WITH counted AS (
    FROM latest_deliveries JOIN shift_calendar ON start_ts <= recorded_at AND recorded_at < end_ts
    WHERE is_active = 1
    QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY start_ts) = 1
)
SELECT lower(rtrim(source_site, ' ')) AS site_key, shift_date, shift_id, count(*) AS loads,
    CAST(coalesce(sum(tonnes), 0) AS DECIMAL(18, 2)) AS tonnes
FROM counted
GROUP BY ALL
