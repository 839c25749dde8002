SELECT unnest(['ws', 'su']) AS code, true AS is_waste
UNION
SELECT lower(rtrim(label, ' ')) AS code, contains(lower(description), 'waste') AS is_waste
FROM vocab
WHERE family_code = 1 AND description IS NOT NULL AND (is_waste OR NOT contains(code, 'waste'))
