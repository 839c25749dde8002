SELECT DISTINCT equip_id, lower(rtrim(equip_name, ' ')) AS name_key,
    TRY_CAST(note.comment_text AS BIGINT) AS ext_id
FROM (SELECT equip_id, equip_name, unnest(equip_comments) AS note FROM equipment)
WHERE note.comment_code = 1
    AND regexp_full_match(note.comment_text, ' *[+-]?[0-9]+ *')
    AND TRY_CAST(note.comment_text AS BIGINT) IS NOT NULL
