"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, max(embedding)::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    GROUP BY vec_id
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 20
"""
