-- uses: standing_movements, assign_ore_waste
SELECT source_unit_id, planned, count(*) AS loads,
    CAST(coalesce(sum(weight), 0) AS DECIMAL(18, 2)) AS tonnes,
    count(*) FILTER (ore_waste <> planned) AS relabelled_loads,
    CAST(coalesce(sum(weight) FILTER (ore_waste <> planned), 0) AS DECIMAL(18, 2))
        AS relabelled_tonnes
FROM (
    SELECT source_unit_id, ore_waste, tonnes AS weight,
        if(source_description ILIKE '%waste%', 'Waste', 'Ore') AS planned
    FROM standing_movements JOIN assign_ore_waste USING (movement_id)
    WHERE source_type = 4 AND ore_waste IS NOT NULL
)
GROUP BY ALL
