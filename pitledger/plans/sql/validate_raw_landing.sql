SELECT delivery_id, movement_id, CAST(landed_at AS DATE) AS landed_date, count(*) AS copies,
    CASE
        WHEN movement_id IS NULL THEN 'no_movement_id'
        WHEN length(shot) > 50 THEN 'shot_too_long'
        ELSE 'accepted'
    END AS verdict
FROM raw_movements
GROUP BY ALL
