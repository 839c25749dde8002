-- uses: unresolved_location_worklist, named_units, destination_types
-- levenshtein counts bytes here, up to four per character, so it only narrows the pairs down.
WITH near AS (
    SELECT side, w.name_key AS typed, u.name_key AS meant, unit_id, unit_name
    FROM unresolved_location_worklist w
    JOIN named_units u ON abs(length(w.name_key) - length(u.name_key)) <= 1
    WHERE (side = 'source' OR type_code IN (FROM destination_types))
        AND levenshtein(w.name_key, u.name_key) BETWEEN 1 AND 4
)
SELECT side, typed AS name_key, min(unit_id) AS unit_id, arg_min(unit_name, unit_id) AS unit_name,
    count(DISTINCT unit_id) AS candidates
FROM (SELECT *, unnest(range(length(typed) + 1)) AS kept FROM near)
WHERE left(typed, kept) = left(meant, kept)
    AND (substr(typed, kept + 2) IN (substr(meant, kept + 1), substr(meant, kept + 2))
        OR substr(typed, kept + 1) = substr(meant, kept + 2))
GROUP BY side, typed
