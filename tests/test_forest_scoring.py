"""Tests for scoring with multiple forests in a single pass, using synthetic data."""

import pytest

from clicksieve.models.bagging import predict_with_models
from clicksieve.models.forest import to_bagged_model
from clicksieve.models.pipelines import RandomForest
from clicksieve.models.training_set import TrainingSet
from clicksieve.operators.balancing import LabelledRows
from clicksieve.schema import LABEL
from tests.helpers import to_pandas


def test_single_pass_scoring_matches_spark_ml_for_each_forest(spark, capsys):
    label_expr = f"int(pmod(hash(id, 1), 30) + pmod(hash(id, 3), 20) > pmod(hash(id, 2), 30) + 10) AS {LABEL}"
    df = spark.range(2_000).selectExpr(
        "id", "pmod(hash(id, 1), 30) AS x", "pmod(hash(id, 2), 30) AS y", label_expr
    )
    training_set = TrainingSet.of(LabelledRows.of(df.where("id < 1000")), ["x", "y"])
    forests = [
        RandomForest(num_trees, depth).fit(training_set)
        for num_trees, depth in ((3, 0), (7, 6))
    ]
    scored_df = predict_with_models(
        [to_bagged_model(spark, forest) for forest in forests], df
    )
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    for forest, (_, actual) in zip(
        forests, to_pandas(scored_df).sort_values("id").groupby("model_no"), strict=True
    ):
        expected = to_pandas(forest.predict(df)).sort_values("id")
        assert actual.score.to_numpy() == pytest.approx(
            expected.score.to_numpy(), abs=1e-12
        )
        assert actual.prediction.tolist() == expected.prediction.tolist()
