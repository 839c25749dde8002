SELECT movement_id,
    CASE
        WHEN is_required = 1 AND is_active = 0 THEN 6
        WHEN is_required = 1 AND is_active = 1 THEN 1
        ELSE scenario_code
    END AS scenario_code,
    if(is_required = 1 AND source_key IS NULL, 'Trucking ' || movement_id, source_key) AS source_key
FROM movements
