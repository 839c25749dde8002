-- uses: column_changes
SELECT movement_id, column_name, CAST(old_value AS BIGINT) AS old_id,
    CAST(new_value AS BIGINT) AS new_id, if(new_value IS NULL, 'cleared', 'replaced') AS change_kind
FROM column_changes
WHERE ends_with(column_name, '_id')
    AND old_value IS NOT NULL AND old_value IS DISTINCT FROM new_value
