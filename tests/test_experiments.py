"""Tests for the experiments that compare five classifiers."""

import inspect
import logging
import math

import numpy as np
import pytest
from clicksieve.plans.catalog import find_queries
from tests.helpers import hard_auc

MODEL_NAMES = {
    "decision_tree",
    "random_forest",
    "logistic_regression",
    "linear_svm",
    "boosted_trees",
}
QUERY_OPTIONS = {"rounds": 20}


def assert_models_share_split(results, labels, oversampled: bool, rounds: int) -> None:
    (test_positives,), n_test = set(results.tp + results.fn), math.ceil(len(labels) / 4)
    train_positives = labels.sum() - test_positives
    assert sorted(results.model) == sorted(MODEL_NAMES)
    assert results.set_index("model").rounds.dropna().to_dict() == {
        "boosted_trees": rounds
    }
    assert set(results.n_train) == {
        2 * (len(labels) - n_test - train_positives if oversampled else train_positives)
    }
    assert (
        set(results.n_test)
        == set(results.tp + results.fp + results.tn + results.fn)
        == {n_test}
    )
    np.testing.assert_allclose(
        results.hard_auc,
        (results.tp / test_positives + results.tn / (n_test - test_positives)) / 2,
    )


def test_boosting_queries_default_to_1000_rounds():
    query_params = [
        inspect.signature(query).parameters for query in find_queries().values()
    ]
    assert [
        params["rounds"].default for params in query_params if "rounds" in params
    ] == [1000] * 8
