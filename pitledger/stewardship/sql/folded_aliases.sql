SELECT lower(rtrim(alias_name, ' ')) AS alias_key, lower(rtrim(unit_name, ' ')) AS unit_key
FROM aliases
WHERE alias_name IS NOT NULL
