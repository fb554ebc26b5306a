"""Tests that check evaluation metrics, running totals and top-N queries against their definitions."""

import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, desc

from clicksieve.operators.evaluation import (
    compute_all_metrics,
    compute_confusion_matrix,
    compute_roc_points,
)
from clicksieve.operators.ranking import top_n_rows
from clicksieve.operators.running_totals import magnitude_bucket, with_running_totals
from clicksieve.session import create_small_df
from tests.helpers import count_rows, get_physical_plan

SCORED_SCHEMA = "is_attributed int, score double, prediction double"


def test_auc_handles_ties_negative_scores_and_duplicate_counts(spark):
    rng = random.Random(3)
    scores = [
        rng.choice([0.0, -0.0, 0.5, round(rng.gauss(0, 9), 1)]) for _ in range(120)
    ]
    rows = [
        (int(rng.random() < 0.3), score, float(score > 0), rng.randint(1, 3))
        for score in scores
    ]
    negatives, positives = (
        [row[1] for row in rows if row[0] == label for _ in range(row[3])]
        for label in (0, 1)
    )
    pairwise_wins = [
        (positive > negative) + (positive == negative) / 2
        for positive, negative in product(positives, negatives)
    ]
    tpr = sum(score > 0 for score in positives) / len(positives)
    tnr = sum(score <= 0 for score in negatives) / len(negatives)

    metrics = compute_all_metrics(
        create_small_df(spark, rows, f"{SCORED_SCHEMA}, copies long")
    ).first()
    assert (metrics.positives, metrics.negatives) == (len(positives), len(negatives))
    assert metrics.soft_auc == pytest.approx(sum(pairwise_wins) / len(pairwise_wins))
    assert metrics.hard_auc == pytest.approx((tpr + tnr) / 2)


def test_metrics_that_depend_on_missing_class_are_null(spark):
    scored_df = create_small_df(
        spark, [(0, 0.2, 0.0), (0, 0.2, 0.0), (0, 0.1, 0.0)], SCORED_SCHEMA
    )
    metrics = compute_all_metrics(scored_df).first()
    assert (metrics.tpr, metrics.tnr, metrics.hard_auc, metrics.soft_auc) == (
        None,
        1.0,
        None,
        None,
    )
    assert set(count_rows(compute_roc_points(scored_df))) == {
        (1, 0.2, 0, 2, None, 2 / 3, 0.0),
        (2, 0.1, 0, 3, None, 1.0, 0.0),
    }
    assert set(count_rows(compute_confusion_matrix(scored_df))) == {
        (0, 0, 3, 1.0, 1.0),
        (0, 1, 0, 0.0, None),
        (1, 0, 0, None, 0.0),
        (1, 1, 0, None, None),
    }


def test_running_totals_span_buckets_and_reset_per_group(spark):
    values = [
        -(10**17),
        -5,
        0,
        1,
        2,
        *range(10**6, 10**6 + 3000, 97),
        10**17,
        10**17 + 1,
    ]
    amounts = {
        group: [index % 5 + group for index in range(len(values))] for group in (0, 1)
    }
    rows = [
        (group, value, amount)
        for group in amounts
        for value, amount in zip(values, amounts[group])
    ]
    input_df = create_small_df(
        spark, reversed(rows), "batch long, value long, clicks long"
    )
    totals_df = with_running_totals(
        input_df, ["clicks"], magnitude_bucket(col("value")), ["value"], by=["batch"]
    )
    assert sorted(
        count_rows(
            totals_df.select("batch", "value", "running_clicks", "total_clicks")
        ).elements()
    ) == [
        (group, value, running_total, sum(amounts[group]))
        for group in amounts
        for value, running_total in zip(values, accumulate(amounts[group]))
    ]


def test_top_n_is_exact_when_partitions_are_coalesced(spark, monkeypatch):
    monkeypatch.setattr("clicksieve.operators.ranking.MAX_FINALISTS", 10)
    top_df = top_n_rows(
        spark.range(0, 1000, 1, 40), [col("id") % 250, desc("id")], count=5
    )
    assert "Coalesce 2" in get_physical_plan(top_df)
    assert [row.id for row in top_df.collect()] == [750, 500, 250, 0, 751]
