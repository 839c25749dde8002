WITH landed AS (
    FROM raw_movements
), run_0 AS MATERIALIZED (
    SELECT * FROM ($enrich_movements)
), run_1 AS MATERIALIZED (
    WITH movements AS (FROM run_0),
        raw_movements AS (FROM landed WHERE landed_at::DATE < '2024-03-01')
    SELECT * FROM ($enriched_after_merge)
), run_2 AS MATERIALIZED (
    WITH movements AS (SELECT * EXCLUDE (change_kind) FROM run_1),
        raw_movements AS (FROM landed WHERE landed_at::DATE = '2024-03-01')
    SELECT * FROM ($enriched_after_merge)
), run_3 AS MATERIALIZED (
    WITH movements AS (SELECT * EXCLUDE (change_kind) FROM run_2),
        raw_movements AS (FROM landed WHERE landed_at::DATE > '2024-03-01')
    SELECT * FROM ($enriched_after_merge)
)
SELECT 0 AS run_no, *, NULL AS change_kind FROM run_0
UNION ALL SELECT 1, * FROM run_1
UNION ALL SELECT 2, * FROM run_2
UNION ALL SELECT 3, * FROM run_3
