"""Tests for every corpus query on input tables that are empty, all null, or contain only duplicates of one row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from clicksieve.llm import queries
from clicksieve.session import create_small_df
from tests.llm.corpora import DOCUMENT_SCHEMA, with_conflicting_columns

TABLES = {
    "documents": (DOCUMENT_SCHEMA, (1, "the same few words", "en", "web", 18)),
    "labels": ("doc_id bigint, flag int", (1, 0)),
    "pages": (
        "page_id bigint, url string, html string",
        (1, "u", "<p>the same few words"),
    ),
    "embeddings": ("vec_id bigint, embedding array<float>", (1, [1.0, 2.0])),
}
QUERIES = (
    queries.source_mix,
    queries.toxicity_severity,
    queries.main_text,
    queries.embedding_dedup,
    queries.quality_scores,
    queries.simhash_dedup,
    queries.exact_dedup,
    queries.bpe_round_trip,
)


@pytest.mark.parametrize(("size", "is_null"), [(0, False), (3, True), (3, False)])
def test_queries_preserve_row_count_and_pipeline_deduplicates(
    spark, tmp_path, size, is_null
):
    for name, (schema, row) in TABLES.items():
        df = with_conflicting_columns(
            create_small_df(
                spark, [[None] * len(row) if is_null else row] * size, schema
            )
        )
        table_df = (
            df.drop("toxic").withColumnRenamed("flag", "toxic")
            if name == "labels"
            else df
        )
        table_df.write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, str(tmp_path)).collect()),
            (corpus_pipeline.run, *QUERIES),
        )
    assert list(row_counts) == [min(size, 1), *[size] * len(QUERIES)]
