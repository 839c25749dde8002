-- uses: routed_movements, resolve_equipment
WITH used AS (
    FROM routed_movements JOIN resolve_equipment USING (movement_id)
    WHERE recorded_at IS NOT NULL AND source_unit_id IS NOT NULL
)
SELECT m.movement_id, m.source_unit_id, w.movement_id AS witness_id,
    w.load_equip_id AS suggested_equip_id
FROM (FROM used WHERE load_equip_id IS NULL) m
LEFT JOIN (FROM used WHERE load_equip_id IS NOT NULL) w
    ON w.source_unit_id = m.source_unit_id
    AND w.recorded_at >= m.recorded_at - INTERVAL 120 MINUTE
    AND w.recorded_at <= m.recorded_at + INTERVAL 120 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY m.movement_id
    ORDER BY abs(epoch_us(w.recorded_at) - epoch_us(m.recorded_at)), w.movement_id
) = 1
