-- uses: merged_movements
SELECT movement_id, merge_action, decisions.* EXCLUDE (movement_id)
FROM (
    WITH movements AS (SELECT * EXCLUDE (merge_action) FROM merged_movements)
    SELECT * FROM ($release_decisions)
) decisions
JOIN merged_movements USING (movement_id)
