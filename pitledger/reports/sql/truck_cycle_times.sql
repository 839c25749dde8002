-- uses: flagged_movements, resolve_equipment
WITH times AS (
    SELECT DISTINCT haul_equip_id, recorded_at
    FROM flagged_movements JOIN resolve_equipment USING (movement_id)
    WHERE haul_equip_id IS NOT NULL AND recorded_at IS NOT NULL
), spans AS (
    SELECT *, (epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER in_order)) / 60e6 AS span
    FROM times
    WINDOW in_order AS (PARTITION BY haul_equip_id ORDER BY recorded_at)
)
SELECT haul_equip_id, CAST(recorded_at AS DATE) AS cycle_date, count(*) AS cycles,
    avg(span) AS mean_minutes, median(span) AS median_minutes, max(span) AS longest_minutes
FROM spans
WHERE span BETWEEN 5 AND 120
GROUP BY ALL
