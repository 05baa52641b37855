WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM lowered)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT *, lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS next_word FROM words)
    WHERE next_word IS NOT NULL OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.doc_id, reachable.other FROM links JOIN reachable ON links.other = reachable.doc_id
    WHERE reachable.other < links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
