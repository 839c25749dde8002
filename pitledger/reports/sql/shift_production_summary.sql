-- uses: flagged_movements, assign_shifts, validate_movements, assign_scenario_and_key
SELECT shift_date, shift_id, coalesce(movement_class, 'unclassified') AS movement_class,
    count(*) AS loads,
    count(*) FILTER (is_valid) AS valid_loads,
    CAST(coalesce(sum(tonnes) FILTER (is_valid AND s.scenario_code = 1), 0) AS DECIMAL(18, 2))
        AS actual_tonnes,
    CAST(coalesce(sum(tonnes) FILTER (is_valid AND s.scenario_code = 6), 0) AS DECIMAL(18, 2))
        AS disabled_tonnes,
    CAST(coalesce(sum(tonnes) FILTER (NOT is_valid), 0) AS DECIMAL(18, 2)) AS held_tonnes
FROM flagged_movements
JOIN assign_shifts USING (movement_id)
JOIN validate_movements USING (movement_id)
JOIN assign_scenario_and_key s USING (movement_id)
GROUP BY ALL
