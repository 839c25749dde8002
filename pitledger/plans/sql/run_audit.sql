-- uses: column_changes
SELECT column_name AS step,
    count(*) FILTER (in_scope) AS rows_in_scope,
    count(new_value) FILTER (in_scope) AS rows_set,
    count(*) FILTER (in_scope AND new_value IS DISTINCT FROM old_value) AS rows_changed
FROM (
    SELECT *,
        flagged OR (column_name IN ('shift_date', 'shift_name') AND old_value IS NULL) AS in_scope
    FROM column_changes
)
GROUP BY column_name
