-- uses: named_units, grow_alias_dictionary
SELECT lower(rtrim(a.alias_name, ' ')) AS name_key, u.unit_id, u.type_code
FROM grow_alias_dictionary a
JOIN named_units u ON u.name_key = lower(rtrim(a.unit_name, ' '))
