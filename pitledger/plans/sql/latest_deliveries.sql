SELECT movement_id, * EXCLUDE (movement_id)
FROM raw_movements
WHERE movement_id IS NOT NULL AND coalesce(length(shot), 0) <= 50
QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY landed_at DESC, delivery_id DESC) = 1
