-- uses: standing_movements, assign_ore_waste
WITH RECURSIVE inflows AS (
    SELECT dest_unit_id, source_unit_id, source_type IN (6, 7) AS from_pile, ore_waste, tonnes
    FROM standing_movements JOIN assign_ore_waste USING (movement_id)
    WHERE tonnes > 0 AND source_unit_id <> dest_unit_id AND dest_type IN (6, 7)
), shares AS (
    SELECT 0 AS pass, dest_unit_id AS unit_id, CAST(sum(tonnes) AS DECIMAL(18, 2)) AS tonnes_in,
        0::DOUBLE AS ore_share, 0::DOUBLE AS waste_share
    FROM inflows
    GROUP BY dest_unit_id
    UNION ALL
    SELECT own.pass + 1, own.unit_id, own.tonnes_in,
        sum(tonnes * coalesce(if(from_pile, s.ore_share, (ore_waste = 'Ore')::INTEGER), 0))
            / own.tonnes_in,
        sum(tonnes * coalesce(if(from_pile, s.waste_share, (ore_waste = 'Waste')::INTEGER), 0))
            / own.tonnes_in
    FROM shares own
    JOIN inflows ON dest_unit_id = own.unit_id
    LEFT JOIN shares s ON s.unit_id = source_unit_id
    WHERE own.pass < 10
    GROUP BY own.pass, own.unit_id, own.tonnes_in
)
SELECT * EXCLUDE (pass) FROM shares WHERE pass = 10
