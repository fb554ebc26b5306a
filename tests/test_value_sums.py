"""Tests for gradient boosting on a large synthetic dataset."""

import tracemalloc

import numpy as np
import pytest

from clicksieve.models.boosting import BoostedTrees
from clicksieve.models.newton_trees import grow_tree
from clicksieve.models.training_set import TrainingSet
from clicksieve.operators.balancing import LabelledRows
from clicksieve.schema import LABEL
from clicksieve.session import create_small_df


def test_deep_tree_leaf_values_match_newton_steps_on_large_dataset(spark, monkeypatch):
    monkeypatch.setattr("clicksieve.models.boosting.ROUNDS_PER_STAGE", 15)
    rng = np.random.default_rng(0)
    columns = rng.integers(500, size=(3, 30_000)).astype(float)
    labels = (np.sin(columns / 40).sum(axis=0) + rng.normal(size=30_000) > 0).astype(
        int
    )
    df = create_small_df(
        spark, zip(*columns, labels), f"x double, y double, z double, {LABEL} int"
    )
    learner = BoostedTrees(rounds=20, row_share=1, feature_share=1)
    margins = np.zeros(30_000)
    for tree in learner.fit(TrainingSet.of(LabelledRows.of(df), "xyz")).trees:
        probabilities = 1 / (1 + np.exp(-margins))
        leaf_ids = tree._replace(step=np.arange(len(tree.step))).apply(columns)
        expected_steps = (
            0.1
            * np.bincount(leaf_ids, labels - probabilities)
            / (np.bincount(leaf_ids, probabilities * (1 - probabilities)) + 1)
        )
        np.testing.assert_allclose(
            tree.step[leaf_ids], expected_steps[leaf_ids], atol=1e-8
        )
        margins += tree.step[leaf_ids]
