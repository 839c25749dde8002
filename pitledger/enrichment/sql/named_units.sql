SELECT *, lower(rtrim(unit_name, ' ')) AS name_key FROM units
