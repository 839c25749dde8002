WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ) AS terms
    FROM documents
), asked AS (
    SELECT item_id, item, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (SELECT DISTINCT item_id, text, dense_rank() OVER (ORDER BY text) AS item FROM benchmark)
), corpus AS (
    SELECT count(*) AS n_documents, sum(len(terms)) AS n_terms FROM docs WHERE len(terms) > 0
), postings AS (
    SELECT doc, doc_id, term, count(*) AS tf,
        25 + 75 * n * (SELECT n_documents FROM corpus) // (SELECT n_terms FROM corpus) AS m
    FROM (SELECT doc, doc_id, len(terms) AS n, unnest(terms) AS term FROM docs)
    GROUP BY doc, doc_id, term, n
), weights AS (
    SELECT term,
        floor(1000 * ln((SELECT 2 * n_documents + 2 FROM corpus) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), scores AS (
    SELECT item_id, item, doc, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m))) AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term)
    GROUP BY ALL
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id, item ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score::BIGINT AS score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
