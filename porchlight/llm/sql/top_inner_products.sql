WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, sum(query.weight * candidate.weight)::BIGINT AS score
    FROM components query JOIN components candidate USING (term)
    WHERE query.vec_id % 20 = 0 AND candidate.vec_id <> query.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
