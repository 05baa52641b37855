WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_or([x <> 0 FOR x IN embedding]) AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM comparable a JOIN comparable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reachable.other FROM links JOIN reachable ON links.other = reachable.vec_id
    WHERE reachable.other < links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reachable
GROUP BY vec_id
