WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT id_a, id_b
    FROM shared JOIN sizes a ON a.doc_id = id_a JOIN sizes b ON b.doc_id = id_b
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, id_b FROM reachable JOIN links ON id_a = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
