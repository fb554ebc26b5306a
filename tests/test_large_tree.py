"""Tests for training a single fully grown decision tree on a large synthetic dataset."""

import numpy as np

from clicksieve.models.pipelines import DecisionTree
from clicksieve.models.store import load_model, save_model
from clicksieve.models.training_set import TrainingSet
from clicksieve.operators.balancing import LabelledRows
from clicksieve.schema import LABEL
from tests.helpers import to_pandas


def test_large_tree_trains_in_few_jobs_and_matches_spark_ml_scores(
    spark, tmp_path, monkeypatch
):
    label_expr = f"int(pmod(hash(id, 1), 900) + pmod(hash(id, 3), 200) > 30 * pmod(hash(id, 2), 30) + 100) AS {LABEL}"
    df = spark.range(16_000).selectExpr(
        "id", "pmod(hash(id, 1), 900) AS x", "pmod(hash(id, 2), 30) AS y", label_expr
    )
    training_set = TrainingSet.of(LabelledRows.of(df.where("id < 12000")), ["x", "y"])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "large tree")
    try:
        model = DecisionTree().fit(training_set)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 1 <= len(sc.statusTracker().getJobIdsForGroup("large tree")) <= 3
    save_model(spark, model, str(tmp_path))
    monkeypatch.setattr(
        "clicksieve.models.pipelines.LARGE_TREE_LEAVES", training_set.size
    )
    expected = to_pandas(DecisionTree().fit(training_set).predict(df)).sort_values("id")
    assert np.array_equal(
        to_pandas(load_model(spark, str(tmp_path)).predict(df)).sort_values("id").score,
        expected.score,
    )
