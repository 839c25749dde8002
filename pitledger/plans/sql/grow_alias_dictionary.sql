-- uses: named_units
WITH proposals AS (
    SELECT min(name) AS alias_name, split_part(min(name), '~', 1) AS unit_name
    FROM (SELECT source_name AS name FROM movements UNION SELECT dest_name FROM movements)
    WHERE contains(name, '~')
    GROUP BY lower(rtrim(name, ' '))
)
SELECT alias_name, unit_name, false AS learned FROM aliases
UNION ALL
SELECT p.alias_name, p.unit_name, true
FROM proposals p
SEMI JOIN named_units u ON u.name_key = lower(rtrim(p.unit_name, ' '))
ANTI JOIN aliases a
    ON lower(rtrim(a.alias_name, ' ')) = lower(rtrim(p.alias_name, ' '))
    AND lower(rtrim(a.unit_name, ' ')) = lower(rtrim(p.unit_name, ' '))
