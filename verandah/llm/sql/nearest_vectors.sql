WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM (SELECT DISTINCT vec_id, embedding FROM embeddings)
), usable AS (
    SELECT * FROM components QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(floor(64 * q.x) * floor(64 * c.x))::BIGINT AS score
    FROM usable q JOIN usable c USING (place)
    WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
