"""Tests for the weak supervision label model and the quality scorer it trains. The low-quality texts are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from clicksieve.llm import queries
from clicksieve.llm.filters.quality import LabelModel, fit_quality_model, score_quality
from tests.helpers import count_rows, to_pandas
from tests.llm.corpora import documents, make_edge_case_rows, prose

TEXT_CORRUPTORS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "### ".join(words),
    lambda words: " ".join(word for word in words[:4] for _ in range(15)),
)


def make_mixed_quality_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth text is corrupted."""
    rng = Random(seed)
    texts = (prose(rng, rng.randint(30, 200)) for _ in range(num_rows))
    return [
        (i, text if i % 5 else rng.choice(TEXT_CORRUPTORS)(text.split()))
        for i, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    coverage = np.array([0.6, 0.9, 0.8, 1.0, 1.0])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((50_000, 5)) < coverage
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.prose_share, *model.accuracies], [0.7, *accuracies], atol=0.015
    )
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (y_true[:, 0] > 0))
        > np.mean(majority_preds == (y_true[:, 0] > 0)) + 0.02
    )


def test_scorer_trained_on_bounded_sample_generalizes_to_held_out_texts(spark):
    rows = make_mixed_quality_rows(1, 1_500)
    model = fit_quality_model(documents(spark, rows), max_examples=400)
    assert model.label_model.prose_share == pytest.approx(0.8, abs=0.01)
    scored_pdf = to_pandas(
        score_quality(documents(spark, make_mixed_quality_rows(2, 300)), model)
    )
    assert (scored_pdf.kept == (scored_pdf.doc_id % 5 > 0)).all()
    refit_model = fit_quality_model(
        documents(spark, rows[::-1]).repartition(3), max_examples=400
    )
    np.testing.assert_array_equal(refit_model.weights, model.weights)


def test_scores_edge_case_rows(spark, odd_documents):
    model = fit_quality_model(
        odd_documents.unionByName(
            documents(spark, make_mixed_quality_rows(3, 200)), allowMissingColumns=True
        )
    )
    scored_df = score_quality(odd_documents, model)
    assert count_rows(
        scored_df.where("quality BETWEEN 0 AND 1").select("doc_id")
    ) == Counter(row[:1] for row in make_edge_case_rows())
    assert count_rows(
        scored_df.where("quality = 0 AND NOT kept").select("doc_id")
    ) == Counter(zip([1, 2, 3]))
    assert scored_df.where("doc_id IN (7, 8) AND kept").count() == 2


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert score_quality(no_documents, fit_quality_model(no_documents)).isEmpty()
    null_text_df = documents(spark, [(1, None)])
    assert count_rows(score_quality(null_text_df, fit_quality_model(null_text_df))) == {
        (1, 0.0, False): 1
    }


def test_query_agrees_with_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    keep_rates = (
        to_pandas(queries.quality_scores(spark, data_dir).join(labels_df, "doc_id"))
        .groupby("label")
        .kept.mean()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99
