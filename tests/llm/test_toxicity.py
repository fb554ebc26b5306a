"""Tests for ordinal toxicity grading. The insults are synthetic test data."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from clicksieve.llm import queries
from clicksieve.llm.common.linear import SparseRows
from clicksieve.llm.filters.toxicity import (
    drop_toxic_documents,
    fit_cumulative_link,
    fit_toxicity_model,
    score_toxicity,
)
from clicksieve.session import create_small_df
from tests.helpers import count_rows, to_pandas, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

INSULTS_BY_GRADE = {
    0: [],
    1: ["dork", "twit"],
    2: ["numbskull", "blockhead"],
    3: ["vileworm", "gutterfiend"],
}
LABEL_SCHEMA = "doc_id bigint, grade int"


def make_text_with_grade(rng: Random, grade: int) -> str:
    return " ".join(
        [
            prose(rng, 30),
            *(rng.choices(INSULTS_BY_GRADE[grade], k=2) if grade else []),
            prose(rng, 30),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(6)
    rows = [(i, make_text_with_grade(rng, i % 4)) for i in range(100, 700)]
    labels = [(i, i % 4) for i, _ in rows] + [
        (None, 3),
        (1, None),
        (2, -1),
        (103, 0),
        (10, 0),
        (10, 0),
        (9_999, 2),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    return fit_toxicity_model(corpus_df, create_small_df(spark, labels, LABEL_SCHEMA))


def test_cumulative_link_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = SparseRows.counting(
        rng.integers(20_000, size=40_000), rng.integers(3, size=40_000), 20_000, 3
    )
    ranks = np.searchsorted(
        thresholds, features.times(weights) + rng.logistic(size=20_000)
    )
    np.testing.assert_allclose(
        fit_cumulative_link(features, ranks, 0.01), [weights, thresholds], atol=0.08
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    rng = Random(7)
    scored_pdf = to_pandas(
        score_toxicity(
            documents(
                spark, [(i, make_text_with_grade(rng, i % 4)) for i in range(200)]
            ),
            model,
        )
    )
    assert (scored_pdf.grade == scored_pdf.doc_id % 4).all() and (
        scored_pdf.toxic == (scored_pdf.grade > 0)
    ).all()
    assert (scored_pdf.expected_severity - scored_pdf.grade).abs().max() < 0.45


def test_detects_insult_in_long_text(spark, model):
    clean_text = prose(Random(8), 100_000)
    filtered_df = drop_toxic_documents(
        documents(spark, [(1, clean_text), (2, f"{clean_text} “VILEWORM”, you twit")]),
        model,
    )
    assert count_rows(filtered_df.select("doc_id")) == {
        (1,): 1
    } and "Exchange" not in get_physical_plan(filtered_df)


def test_edge_case_rows_are_non_toxic_and_columns_are_preserved(
    odd_documents, no_documents, model
):
    expected_ids = Counter(row[:1] for row in make_edge_case_rows())
    assert (
        count_rows(
            score_toxicity(odd_documents, model).where("NOT toxic").select("doc_id")
        )
        == expected_ids
    )
    filtered_df = drop_toxic_documents(odd_documents, model)
    assert (
        filtered_df.columns == odd_documents.columns
        and count_rows(filtered_df.select("doc_id")) == expected_ids
    )
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)], [(4, 0), (5, 0), (9, 1)]])
def test_flags_nothing_when_trained_on_too_few_labels(spark, odd_documents, labels):
    model = fit_toxicity_model(
        odd_documents, create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert score_toxicity(odd_documents, model).where("toxic").isEmpty()


def test_grades_learned_from_binary_labels_generalize_to_held_out_documents(
    spark, data_root
):
    large_data_dir = str(data_root / "sf0.1")
    corpus_df = queries.read_table(spark, large_data_dir, "documents")
    labels_df = queries.read_table(spark, large_data_dir, "labels").selectExpr(
        "doc_id", "toxic AS flag"
    )
    model = fit_toxicity_model(
        corpus_df, labels_df.where("doc_id % 4 > 0").withColumnRenamed("flag", "grade")
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    held_out_df = score_toxicity(corpus_df, model).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )
    toxic_rates = to_pandas(held_out_df).groupby("flag").toxic.mean()
    assert toxic_rates[0] < 0.005 and toxic_rates[1] > 0.95


def test_query_grades_every_document(spark, data_dir):
    scored_pdf = to_pandas(queries.toxicity_severity(spark, data_dir))
    assert len(scored_pdf) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        scored_pdf.expected_severity.between(0, 3).all()
        and 0.05 < scored_pdf.toxic.mean() < 0.2
    )
