-- uses: standing_movements
WITH used AS (
    FROM standing_movements
    WHERE tonnes > 0 AND recorded_at IS NOT NULL AND source_unit_id IS DISTINCT FROM dest_unit_id
), deposits AS (
    SELECT dest_unit_id AS unit_id, movement_id, recorded_at, tonnes,
        sum(tonnes) OVER (PARTITION BY dest_unit_id ORDER BY recorded_at, movement_id) AS upto
    FROM used WHERE dest_type IN (6, 7)
), withdrawals AS (
    SELECT source_unit_id AS unit_id, movement_id, recorded_at, tonnes,
        sum(tonnes) OVER (PARTITION BY source_unit_id ORDER BY recorded_at, movement_id) AS upto
    FROM used WHERE source_type IN (6, 7)
)
SELECT w.movement_id AS withdrawal_id, d.movement_id AS deposit_id, unit_id,
    CAST(least(w.upto, d.upto) - greatest(w.upto - w.tonnes, d.upto - d.tonnes) AS DECIMAL(18, 2))
        AS tonnes,
    d.recorded_at > w.recorded_at AS overdrawn
FROM withdrawals w JOIN deposits d USING (unit_id)
WHERE w.upto - w.tonnes < d.upto AND d.upto - d.tonnes < w.upto
