-- uses: flagged_movements, resolve_equipment
WITH centred AS (
    SELECT movement_id, type_id, tonnes,
        quantile_disc(tonnes, 0.5) OVER (PARTITION BY type_id) AS median_tonnes
    FROM flagged_movements
    JOIN resolve_equipment USING (movement_id)
    JOIN equipment ON equip_id = haul_equip_id
    WHERE tonnes IS NOT NULL AND type_id IS NOT NULL
)
SELECT *,
    CAST(quantile_disc(abs(tonnes - median_tonnes), 0.5) OVER (PARTITION BY type_id)
        AS DECIMAL(18, 2)) AS spread_tonnes,
    if(tonnes > median_tonnes, 'over', 'under') AS direction
FROM centred
QUALIFY abs(tonnes - median_tonnes) > 5 * spread_tonnes
