-- uses: flagged_movements
SELECT * FROM movements WHERE is_required IS DISTINCT FROM 1
UNION ALL BY NAME
SELECT * FROM flagged_movements
