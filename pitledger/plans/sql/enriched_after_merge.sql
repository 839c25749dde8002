-- uses: merged_movements
WITH enriched AS MATERIALIZED (
    WITH movements AS (SELECT * EXCLUDE (merge_action) FROM merged_movements)
    SELECT * FROM ($enrich_movements)
), differing AS (
    FROM enriched EXCEPT FROM movements
)
SELECT enriched.*,
    CASE
        WHEN movement_id NOT IN (SELECT movement_id FROM differing) THEN NULL
        WHEN merge_action = 'inserted' THEN 'inserted'
        WHEN merge_action = 'updated' THEN 'corrected'
        ELSE 'revised'
    END AS change_kind
FROM enriched JOIN merged_movements USING (movement_id)
