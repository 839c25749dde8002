-- uses: routed_movements, assign_ore_waste
SELECT dump_id, count(*) AS loads, count(DISTINCT source_unit_id) AS sources,
    count(DISTINCT dest_unit_id) AS destinations,
    count(*) FILTER (ore_waste = 'Ore') AS ore_loads,
    count(*) FILTER (ore_waste = 'Waste') AS waste_loads,
    count(DISTINCT dest_unit_id) > 1 OR count(DISTINCT ore_waste) > 1 AS conflicting
FROM routed_movements JOIN assign_ore_waste USING (movement_id)
WHERE dump_id IS NOT NULL
GROUP BY dump_id
HAVING loads > 1
