"""Stage-by-stage tests for the corpus pipeline, using synthetic documents with known duplicates and toxic text."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

import corpus_pipeline
from clicksieve.session import create_small_df
from clicksieve.sources.scratch import materialize
from tests.helpers import count_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, split_words

CLEAN = range(100, 400)
TOXIC = range(400, 460)
COPIED = range(500, 520)
NEAR = range(600, 620)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a data directory where clean texts 100-119 have exact duplicates and 120-139 have uppercase duplicates."""
    rng = Random(10)
    output_dir = tmp_path_factory.mktemp("planted")
    texts = {doc_id: prose(rng, 80) for doc_id in CLEAN}
    texts |= {
        doc_id: f"{prose(rng, 40)} numbskull {prose(rng, 40)} blockhead"
        for doc_id in TOXIC
    }
    texts |= {doc_id: texts[doc_id - 400] for doc_id in COPIED} | {
        doc_id: texts[doc_id - 480].upper() for doc_id in NEAR
    }
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 2]
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_dtypes
        outputs.append(docs_df.collect())
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in outputs]
    assert ids_by_stage[:3] == [
        [*CLEAN, *COPIED, *NEAR],
        [*CLEAN[20:], *COPIED, *NEAR],
        [*CLEAN[20:], *COPIED],
    ]
    assert set(outputs[3]) <= set(outputs[2])
    words_by_source = Counter(
        row.source for row in outputs[3] for _ in split_words(row.text)
    )
    assert words_by_source == pytest.approx(
        {"a": 15_000, "b": 6_000, "c": 3_000}, abs=40
    )
    expected = Counter(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in outputs[3]
    )
    assert (
        count_rows(
            corpus_pipeline.run(spark, planted).select("doc_id", "decoded_sha256")
        )
        == expected
    )


def test_edge_case_rows_and_extra_columns_pass_through_all_stages(
    spark, planted, odd_documents
):
    docs_df = odd_documents
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == odd_documents.columns
        assert set(count_rows(docs_df.select("doc_id", "text", "source"))) <= set(
            make_edge_case_rows()
        )
        input_count = docs_df.count()
        docs_df = materialize(stage(spark, docs_df, planted))
    assert docs_df.count() == input_count > 0


def test_empty_input_returns_empty_output(spark, planted, no_documents):
    assert all(
        stage(spark, no_documents, planted).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
