-- uses: grow_alias_dictionary, named_units
WITH RECURSIVE pairs AS (
    SELECT lower(rtrim(alias_name, ' ')) AS a, lower(rtrim(unit_name, ' ')) AS b
    FROM grow_alias_dictionary
    WHERE alias_name IS NOT NULL AND unit_name IS NOT NULL
), ties AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
tied AS (
    SELECT a AS name_key, a AS other FROM ties
    UNION
    SELECT name_key, b FROM tied JOIN ties ON a = other
)
SELECT tied.name_key, min(other) AS cluster_key, count(DISTINCT other) AS cluster_names,
    count(unit_id) AS cluster_units
FROM tied LEFT JOIN named_units u ON u.name_key = other
GROUP BY tied.name_key
