SELECT movement_id,
    CAST(generate_subscripts(string_split(source_name, '_'), 1) AS INTEGER) AS token_no,
    unnest(string_split(source_name, '_')) AS token
FROM movements
WHERE source_name IS NOT NULL
UNION ALL
SELECT movement_id, NULL, NULL FROM movements WHERE source_name IS NULL
