"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = max(doc_id) OVER equal_texts AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal_texts AS (PARTITION BY coalesce(text, ''))
"""

EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable AS one JOIN usable AS other
        ON one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other_id
    FROM links JOIN reached ON reached.vec_id = links.other_id
    WHERE reached.other_id < links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
"""
