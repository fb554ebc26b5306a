"""Tests for training forests of large trees and scoring with many trees, using synthetic data."""

import numpy as np
import pytest

from clicksieve.models.bagging import (
    BaggedModel,
    fit_gini_tree,
    compute_quantile_thresholds,
)
from clicksieve.models.pipelines import RandomForest
from clicksieve.models.store import _serialize_model, load_model, save_model
from clicksieve.models.training_set import TrainingSet
from clicksieve.models.tree_sums import RankEncoder
from clicksieve.operators.balancing import LabelledRows
from clicksieve.schema import LABEL
from tests.helpers import to_pandas, hard_auc


def make_random_tree(seed: int, depth: int, features: int = 2):
    rng = np.random.default_rng(seed)
    columns = rng.integers(12, size=(features, 300))
    labels = rng.integers(2, size=300)
    weights = rng.poisson(999, 300)
    tree = fit_gini_tree(
        columns, [np.arange(11) + 0.5] * features, labels, weights, depth, rng
    )
    return tree, columns.astype(float), labels, weights


@pytest.mark.parametrize("seed", range(5))
def test_gini_tree_matches_brute_force_reference(seed):
    tree, columns, labels, weights = make_random_tree(seed, depth=5)
    expected = np.zeros(300)

    def positive_rate(indices):
        return np.average(labels[indices], weights=weights[indices])

    def impurity(*nodes):
        return sum(
            weights[indices].sum()
            * positive_rate(indices)
            * (1 - positive_rate(indices))
            for indices in nodes
            if len(indices)
        )

    def grow_reference_tree(indices, depth):
        """Fill `expected` for these rows. Return the predicted class if the node becomes a leaf, otherwise None."""
        split_masks = [
            column[indices] <= threshold
            for column in columns
            for threshold in range(11)
        ]
        best_split = min(
            ((indices[mask], indices[~mask]) for mask in split_masks),
            key=lambda split: impurity(*split),
        )
        if depth and impurity(*best_split) < impurity(indices) - 1e-9:
            left_class, right_class = (
                grow_reference_tree(child, depth - 1) for child in best_split
            )
            if left_class is None or left_class != right_class:
                return None
        expected[indices] = positive_rate(indices)
        return positive_rate(indices) > 0.5

    grow_reference_tree(np.arange(300), 5)
    assert tree.apply(columns) == pytest.approx(expected)


def test_quantile_thresholds_separate_all_values_or_balance_bins():
    assert compute_quantile_thresholds(
        np.array([4, 1, 2, 2]), np.ones(4), 3
    ).tolist() == [1.5, 3]
    assert compute_quantile_thresholds(np.arange(100), np.ones(100), 4).tolist() == [
        24.5,
        49.5,
        74.5,
    ]
    assert compute_quantile_thresholds(
        np.arange(6), np.array([1_000, 1, 1, 1, 1, 1]), 4
    ).tolist() == [0.5, 1.5, 2.5]
    assert compute_quantile_thresholds(np.full(3, 7), np.ones(3), 4).tolist() == []


def test_packed_tree_sums_equal_sum_of_individual_trees():
    trees = [make_random_tree(depth, depth, features=3)[0] for depth in (0, 1, 4, 30)]
    columns = np.random.default_rng(0).choice(
        [*np.arange(-1, 13, 0.5), np.nan, np.inf, -np.inf], (3, 50_000)
    )
    encoder = RankEncoder.of_trees(trees, 3)
    sums = encoder.add_up(
        [encoder.pack(tree) for tree in trees], encoder.blocks(columns)
    )
    assert np.array_equal(sums, sum(tree.apply(columns) for tree in trees))


def test_large_forest_trains_in_few_jobs_and_round_trips_through_storage(
    spark, tmp_path
):
    label_expr = f"int(pmod(hash(id, 1), 900) + pmod(hash(id, 3), 200) > pmod(hash(id, 2), 900) + 100) AS {LABEL}"
    df = spark.range(14_000).selectExpr(
        "id", "pmod(hash(id, 1), 900) AS x", "pmod(hash(id, 2), 900) AS y", label_expr
    )
    training_set = TrainingSet.of(LabelledRows.of(df.where("id < 12000")), ["x", "y"])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "large forest")
    try:
        model = RandomForest(trees=11).fit(training_set)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 1 <= len(sc.statusTracker().getJobIdsForGroup("large forest")) <= 3
    save_model(spark, model, str(tmp_path))
    scored_pdf = to_pandas(
        load_model(spark, str(tmp_path)).predict(df.where("id >= 12000"))
    )
    columns = np.array([scored_pdf.x, scored_pdf.y], float)
    assert np.array_equal(
        scored_pdf.score, sum(tree.apply(columns) for tree in model.trees) / 11
    )
    assert len(model.trees) == 11 and hard_auc(scored_pdf) >= 0.9


def test_large_forest_bootstraps_duplicate_rows_independently(spark):
    df = spark.range(20_000).selectExpr("1 AS x", f"int(id % 2) AS {LABEL}")
    model = RandomForest(trees=200).fit(TrainingSet.of(LabelledRows.of(df), ["x"]))
    assert np.std([tree.step[0] for tree in model.trees]) == pytest.approx(
        np.sqrt(0.25 / 20_000), rel=0.2
    )


def test_serialized_trees_are_not_embedded_in_query_plan(spark):
    trees = tuple(make_random_tree(seed, depth=3)[0] for seed in range(3))
    _, trees_df = _serialize_model(spark, BaggedModel(("x", "y"), trees))
    assert not trees_df.isLocal() and [row.tree.step for row in trees_df.collect()] == [
        tree.step.tolist() for tree in trees
    ]
