WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT doc_id, place, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward, ''
    ) AS words
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), notices AS (
    SELECT doc_id, place, CASE
        WHEN words = 'under the mit license ' THEN 'mit'
        WHEN words = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(words, 'cc by nc ') THEN 'cc-by-nc'
    END AS label
    FROM ahead WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN notices USING (doc_id)
GROUP BY doc_id
