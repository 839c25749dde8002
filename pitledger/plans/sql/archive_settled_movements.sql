WITH judged AS (
    SELECT *, coalesce(is_required IS DISTINCT FROM 1 AND recorded_at < '2024-03-01', false) AS due
    FROM movements
), sorted AS (
    SELECT *, CASE
        WHEN NOT due THEN 'kept'
        WHEN EXISTS (FROM judged o WHERE NOT o.due AND o.dump_id = m.dump_id) THEN 'kept_for_dump'
        ELSE 'archived'
    END AS outcome
    FROM judged m
)
SELECT movement_id, outcome,
    if(outcome = 'archived', date_trunc('month', recorded_at)::DATE, NULL) AS archive_month,
    dump_id, recorded_at, is_required, tonnes, source_key, spotted_name
FROM sorted
