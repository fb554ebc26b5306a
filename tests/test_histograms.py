"""Tests for training forests of small trees on heavily duplicated synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from clicksieve.models.bagging import fit_gini_tree
from clicksieve.models.pipelines import RandomForest
from clicksieve.models.training_set import WEIGHT, TrainingSet
from clicksieve.operators.balancing import ClassCounts, LabelledRows
from clicksieve.schema import LABEL
from tests.helpers import to_pandas


def test_forest_with_huge_duplicate_counts_matches_weighted_tree(spark):
    label_expr = f"int(pmod(hash(id, 1), 12) > pmod(hash(id, 3), 9) + pmod(hash(id, 2), 3)) AS {LABEL}"
    df = spark.range(900).selectExpr(
        "pmod(hash(id, 1), 12) AS x", "pmod(hash(id, 2), 12) AS y", label_expr
    )
    training_set = TrainingSet.of(LabelledRows.of(df), ["x", "y"])
    weighted_df = training_set.examples.withColumn(
        WEIGHT, expr(f"(pmod(hash(x, y, {LABEL}), 1000) + 1) * 1e12")
    )
    x, y, labels, weights = (
        to_pandas(weighted_df.select("x", "y", LABEL, WEIGHT))
        .to_numpy()
        .T.astype(np.int64)
    )
    counts = ClassCounts(int(weights @ labels), int(weights @ (1 - labels)))
    model = RandomForest(trees=2, depth=4, max_single_rows=10).fit(
        replace(training_set, examples=weighted_df, counts=counts)
    )
    columns = np.array([x, y])
    thresholds = [np.arange(11) + 0.5] * 2
    expected = fit_gini_tree(
        columns, thresholds, labels, weights // 10**12, 4, np.random.default_rng(0)
    )
    assert len(model.trees) == 2 and len(expected.step) > 3
    for tree in model.trees:
        assert tree.apply(columns) == pytest.approx(expected.apply(columns), abs=1e-5)


def test_duplicates_add_no_partitions_and_preserve_bootstrap_variance(spark):
    df = spark.range(1_200_000).selectExpr("1 AS x", f"int(id % 2) AS {LABEL}")
    training_set = TrainingSet.of(LabelledRows.of(df), ["x"])
    assert (
        training_set.size == 1_200_000
        and training_set.examples.rdd.getNumPartitions() == 2
    )
    model = RandomForest(trees=200, depth=1, max_single_rows=10).fit(training_set)
    assert np.std([tree.step[0] for tree in model.trees]) == pytest.approx(
        np.sqrt(0.25 / 1_200_000), rel=0.2
    )
