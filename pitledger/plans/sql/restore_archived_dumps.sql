-- uses: archive_settled_movements, merged_movements
WITH placed AS (
    SELECT m.*, a.archive_month,
        coalesce(a.outcome = 'archived' AND m.merge_action = 'unchanged', false) AS was_archived
    FROM merged_movements m LEFT JOIN archive_settled_movements a USING (movement_id)
), open_dumps AS (
    SELECT dump_id FROM placed
    WHERE is_required = 1 OR recorded_at IS NULL OR recorded_at >= '2024-03-01'
)
SELECT movement_id,
    if(was_archived, if(is_open, 'restored', 'archived'), 'kept') AS outcome,
    if(outcome = 'archived', archive_month, NULL) AS archive_month,
    dump_id, recorded_at, is_required, tonnes, source_key, spotted_name
FROM (SELECT *, dump_id IN (FROM open_dumps) AS is_open FROM placed)
