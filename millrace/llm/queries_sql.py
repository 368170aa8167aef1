"""Brute-force DuckDB SQL reference implementations of ``queries``, for small tables."""

TOP_SCORING_EMBEDDINGS = """
WITH quantized AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM (
    SELECT
        asking.vec_id AS query_id,
        offered.vec_id,
        list_dot_product(asking.vector, offered.vector)::BIGINT AS score
    FROM quantized AS asking JOIN quantized AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""
