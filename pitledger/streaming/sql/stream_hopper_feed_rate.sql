-- uses: standing_movements
SELECT dest_unit_id,
    time_bucket(INTERVAL 15 MINUTE, recorded_at) - quarters_back * INTERVAL 15 MINUTE
        AS window_start,
    count(*) AS loads,
    CAST(sum(tonnes) AS DECIMAL(18, 2)) AS tonnes
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM standing_movements)
WHERE dest_type = 20 AND tonnes > 0 AND recorded_at IS NOT NULL
GROUP BY ALL
