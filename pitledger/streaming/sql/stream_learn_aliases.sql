-- uses: named_units, folded_aliases
WITH proposals AS (
    SELECT lower(rtrim(name, ' ')) AS alias_key,
        lower(rtrim(split_part(name, '~', 1), ' ')) AS unit_key
    FROM (SELECT unnest([source_name, dest_name]) AS name FROM raw_movements)
    WHERE contains(name, '~')
    EXCEPT
    SELECT alias_key, unit_key FROM folded_aliases
)
SELECT alias_key, unit_key, min(unit_id) AS unit_id
FROM proposals JOIN named_units ON name_key = unit_key
GROUP BY ALL
