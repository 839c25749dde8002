WITH deliveries AS (
    SELECT DISTINCT *, (epoch_us(landed_at) - epoch_us(recorded_at)) / 60e6 AS delay
    FROM raw_movements
)
SELECT lower(rtrim(source_site, ' ')) AS site_key, CAST(landed_at AS DATE) AS landed_date,
    count(*) AS deliveries,
    count(*) FILTER (delay > 60) AS late,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay IS NULL) AS untimed,
    max(delay) AS max_delay_minutes
FROM deliveries
GROUP BY ALL
