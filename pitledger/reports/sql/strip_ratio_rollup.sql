-- uses: standing_movements, assign_ore_waste, unit_ancestors
WITH counted AS (
    SELECT unnest(['bench', 'pit', 'operation']) AS tree_level,
        unnest([bench_id, pit_id, operation_id]) AS unit_id, ore_waste, tonnes
    FROM standing_movements
    JOIN assign_ore_waste USING (movement_id)
    JOIN unit_ancestors a ON a.unit_id = source_unit_id
    WHERE source_type = 4 AND operation_id IS NOT NULL
)
SELECT tree_level, unit_id,
    CAST(coalesce(sum(tonnes) FILTER (ore_waste = 'Ore'), 0) AS DECIMAL(18, 2)) AS ore_tonnes,
    CAST(coalesce(sum(tonnes) FILTER (ore_waste = 'Waste'), 0) AS DECIMAL(18, 2)) AS waste_tonnes,
    CAST(coalesce(sum(tonnes) FILTER (ore_waste IS NULL), 0) AS DECIMAL(18, 2))
        AS unlabelled_tonnes,
    if(ore_tonnes > 0, waste_tonnes::DOUBLE / ore_tonnes::DOUBLE, NULL) AS strip_ratio
FROM counted
GROUP BY tree_level, unit_id
