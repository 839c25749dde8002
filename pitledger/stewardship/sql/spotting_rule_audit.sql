-- uses: flagged_movements, spotted_meanings
WITH own_rules AS (
    SELECT lower(rtrim(converted, ' ')) AS code_key, original, lower(rtrim(spotted, ' ')) AS code
    FROM spotting_matrix
    WHERE lower(rtrim(site, ' ')) = 'cc' AND converted IS NOT NULL
), verdicts AS (
    SELECT code_key AS judged, if(bool_or(is_waste), 'Waste', 'Ore') AS verdict
    FROM own_rules JOIN spotted_meanings USING (code)
    GROUP BY code_key
)
SELECT *,
    (SELECT verdict FROM verdicts WHERE judged = code_key) AS stated_verdict,
    (SELECT verdict FROM verdicts WHERE judged = lower(rtrim(original, ' '))) AS applied_verdict,
    (SELECT count(*) FROM flagged_movements
        WHERE lower(rtrim(source_site, ' ')) = 'cinder crag'
            AND lower(rtrim(left(string_split(source_name, '_')[4], 2), ' ')) = code_key) AS loads
FROM (
    SELECT code_key, count(DISTINCT original) AS originals, min(original) AS original
    FROM own_rules
    GROUP BY code_key
)
