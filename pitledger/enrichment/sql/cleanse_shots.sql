SELECT movement_id,
    CASE
        WHEN is_required IS DISTINCT FROM 1 THEN shot
        WHEN regexp_full_match(shot, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN shot
    END AS shot
FROM movements
