"""Independent DuckDB reference queries for the expected results of some predefined runs."""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT
        asking.vec_id AS query_id,
        found.vec_id,
        list_inner_product(asking.components, found.components)::BIGINT AS score
    FROM whole AS asking JOIN whole AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10
"""

DOCUMENT_SHARDS_SQL = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), placed AS (
    SELECT
        doc_id,
        size,
        (8 * (2 * sum(size) OVER (ORDER BY doc_id) - size) // (2 * sum(size) OVER ()))::INTEGER
            AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM placed
"""
