"""Brute-force DuckDB reference implementations of the queries whose full result can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components
    FROM embeddings WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT query.row_no, query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.components, other.components)]), 0) AS score
    FROM vectors query JOIN vectors other ON query.row_no != other.row_no WHERE query.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id NULLS LAST))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10"""
