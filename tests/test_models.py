"""Tests for model training on small synthetic datasets and for model persistence."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import spark_partition_id

from clicksieve.models.boosting import BoostedTrees
from clicksieve.models.forest import Forest, Node
from clicksieve.models.linear import LOGISTIC, LinearSvm, fit_linear
from clicksieve.models.newton_trees import TreeParams, grow_tree
from clicksieve.models.pipelines import (
    PRODUCTION_FOREST,
    DecisionTree,
    FittedPipeline,
    LogisticRegression,
    RandomForest,
)
from clicksieve.models.store import MODEL_FILE, load_model, save_model
from clicksieve.models.training_set import FEATURE_VECTOR, TrainingSet, build_assembler
from clicksieve.operators.balancing import LabelledRows
from clicksieve.schema import LABEL
from clicksieve.session import create_small_df
from clicksieve.sources import files
from tests.helpers import count_rows, fail_once, to_pandas, hard_auc
from tests.odd_tables import FOREST_NODES

FEATURES = ("x", "y", "constant")
SCHEMA = f"x long, y long, constant long, {LABEL} int"
SMALL_FOREST = Forest(tuple(Node(*node) for node in FOREST_NODES))


def make_noisy_df(spark, seed: int):
    """Return a DataFrame whose label is a noisy indicator of x > y."""
    rng = np.random.default_rng(seed)
    x, y = np.divmod(rng.choice(900, size=400, replace=False), 30)
    labels = (x - y + rng.normal(0, 4, 400) > 0).astype(int)
    return create_small_df(spark, zip(x, y, [7] * 400, labels), SCHEMA)


def predict_scores(model, df) -> np.ndarray:
    return to_pandas(model.predict(df)).sort_values(["x", "y"]).score.to_numpy()


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(LabelledRows.of(make_noisy_df(spark, seed=1)), FEATURES)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_noisy_df(spark, seed=2)


@pytest.mark.parametrize(
    "learner",
    [
        DecisionTree(),
        RandomForest(),
        LogisticRegression(),
        LinearSvm(),
        BoostedTrees(rounds=20),
    ],
    ids=lambda learner: type(learner).__name__,
)
def test_model_generalizes_and_round_trips_when_overwriting_saved_model(
    spark, training, unseen, learner, tmp_path
):
    model = learner.fit(training)
    scored_pdf = to_pandas(model.predict(unseen))
    assert list(scored_pdf.columns) == [*unseen.columns, "score", "prediction"]
    assert hard_auc(scored_pdf) >= 0.8
    save_model(spark, SMALL_FOREST, str(tmp_path))
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.features == FEATURES and predict_scores(
        loaded, unseen
    ) == pytest.approx(predict_scores(model, unseen), abs=1e-12)
    assert [path.name for path in tmp_path.glob("[!.]*")] == [MODEL_FILE]


def test_duplicate_rows_keep_their_total_weight(spark):
    df = create_small_df(
        spark, [(1, 1, 7, 1)] * 300 + [(1, 1, 7, 0)] * 100 + [(2, 1, 7, 0)] * 3, SCHEMA
    )
    training_set = TrainingSet.of(LabelledRows.of(df), FEATURES)
    assert count_rows(training_set.examples.select("weight")) == {
        (300,): 1,
        (100,): 1,
        (3,): 1,
    }
    assert count_rows(training_set.single_rows().select(LABEL, "weight")) == {
        (1, 1): 300,
        (0, 1): 103,
    }
    assert predict_scores(DecisionTree().fit(training_set), df.distinct()).tolist() == [
        0.75,
        0.75,
        0.0,
    ]


def test_large_training_set_preserves_values_across_multiple_partitions(spark):
    df = spark.range(700_000).selectExpr("sqrt(id) AS x", f"int(id % 2) AS {LABEL}")
    training_set = TrainingSet.of(LabelledRows.of(df), ["x"])
    for examples_df in (training_set.examples, training_set.single_rows()):
        pdf = to_pandas(
            examples_df.select(
                vector_to_array(FEATURE_VECTOR)[0].alias("x"),
                spark_partition_id().alias("task"),
            )
        )
        assert (
            np.array_equal(np.sort(pdf.x), np.sqrt(np.arange(700_000)))
            and pdf.task.nunique() == 7
        )


def test_max_rows_samples_exact_number_of_training_rows(spark):
    labelled = LabelledRows.of(
        make_noisy_df(spark, seed=1).union(make_noisy_df(spark, seed=1))
    )
    sampled = TrainingSet.of(labelled, FEATURES, max_rows=150)
    assert sampled.size == 150 and set(
        count_rows(sampled.examples.select(*FEATURES, LABEL))
    ) <= set(count_rows(labelled.rows))
    assert TrainingSet.of(labelled, FEATURES, max_rows=800).size == 800
    with pytest.raises(ValueError, match="1 to 100 training rows"):
        BoostedTrees(max_rows=100).fit(sampled)


def test_boosting_subsample_weights_have_binomial_mean_and_variance():
    weights = np.array(
        [
            BoostedTrees().drawn_weights(np.array([1, 1_000]), round_no)
            for round_no in range(2_000)
        ]
    )
    assert weights.mean(axis=0) == pytest.approx([0.8, 800], rel=0.03)
    assert weights.var(axis=0) == pytest.approx([0.16, 160], rel=0.1)


def test_forest_bootstraps_duplicate_rows_independently(spark):
    df = create_small_df(spark, [(1, 1, 7, 1), (1, 1, 7, 0)] * 1_000, SCHEMA)
    model = RandomForest(trees=200, depth=1).fit(
        TrainingSet.of(LabelledRows.of(df), FEATURES)
    )
    download_rates = [
        node.download_share for node in Forest.from_pipeline(spark, model).nodes
    ]
    assert np.std(download_rates) == pytest.approx(math.sqrt(0.25 / 2_000), rel=0.2)


def test_sibling_leaves_with_same_prediction_keep_distinct_probabilities(spark):
    df = create_small_df(
        spark,
        [
            (x, 0, 7, int(i < positives))
            for x, positives in enumerate((9, 6))
            for i in range(10)
        ],
        SCHEMA,
    )
    model = DecisionTree().fit(TrainingSet.of(LabelledRows.of(df), FEATURES))
    assert predict_scores(model, df.drop(LABEL).distinct()) == pytest.approx([0.9, 0.6])


def test_fully_grown_tree_fits_alternating_labels_exactly(spark):
    df = create_small_df(spark, [(x, 0, 7, x % 2) for x in range(28)], SCHEMA)
    assert (
        predict_scores(
            DecisionTree().fit(TrainingSet.of(LabelledRows.of(df), FEATURES)), df
        ).tolist()
        == [0, 1] * 14
    )


def test_min_leaf_share_limits_tree_size(training):
    assert DecisionTree(min_leaf_share=0.2).fit(training).classifier.numNodes <= 9


def test_forest_is_independent_of_row_order(spark, training):
    reordered = TrainingSet.of(
        LabelledRows.of(make_noisy_df(spark, seed=1).repartition(3)), FEATURES
    )
    first, second = (
        Forest.from_pipeline(spark, PRODUCTION_FOREST.fit(training_set))
        for training_set in (training, reordered)
    )
    assert first == second


def test_newton_solver_matches_spark_ml_logistic_regression(training, unseen):
    newton_model = fit_linear(training.examples, FEATURES, LOGISTIC)
    assert newton_model.terms["constant"] == 0
    probabilities = 1 / (1 + np.exp(-predict_scores(newton_model, unseen)))
    assert probabilities == pytest.approx(
        predict_scores(LogisticRegression().fit(training), unseen), abs=1e-3
    )


def test_each_boosting_round_is_a_damped_newton_step(spark, monkeypatch):
    monkeypatch.setattr("clicksieve.models.boosting.ROUNDS_PER_STAGE", 7)
    df = create_small_df(
        spark, [(0, 0, 7, 1)] * 30 + [(0, 0, 7, 0)] * 10 + [(1, 0, 7, 0)] * 40, SCHEMA
    )
    model = BoostedTrees(rounds=20, row_share=1, feature_share=1).fit(
        TrainingSet.of(LabelledRows.of(df), FEATURES)
    )
    margins = np.zeros(2)
    probabilities = np.full(2, 0.5)
    for _ in range(20):
        margins += (
            0.1
            * 40
            * ([0.75, 0] - probabilities)
            / (40 * probabilities * (1 - probabilities) + 1)
        )
        probabilities = 1 / (1 + np.exp(-margins))
    assert predict_scores(model, df.drop(LABEL).distinct()) == pytest.approx(
        probabilities
    )


@pytest.mark.parametrize("seed", range(5))
def test_grow_tree_matches_brute_force_split_search(seed):
    rng = np.random.default_rng(seed)
    columns = rng.integers(12, size=(3, 200)).astype(float)
    grad_hess = rng.normal(size=200) + 1j * rng.random(200)
    expected = np.zeros(200)
    features = np.array([2, 0])

    def score_node(indices):
        total = grad_hess[indices].sum()
        return total.real**2 / (total.imag + 1) if total.imag >= 2 else -np.inf

    def grow_node(indices, remaining_depth):
        expected[indices] = grad_hess[indices].real.sum() / (
            grad_hess[indices].imag.sum() + 1
        )
        masks = [
            columns[feature, indices] <= threshold
            for feature in features
            for threshold in range(12)
        ]
        best_split = max(
            ((indices[mask], indices[~mask]) for mask in masks),
            key=lambda split: sum(map(score_node, split)),
        )
        if (
            remaining_depth
            and sum(map(score_node, best_split)) > score_node(indices) + 1e-6
        ):
            for child_indices in best_split:
                grow_node(child_indices, remaining_depth - 1)

    grow_node(np.arange(200), 5)
    tree = grow_tree(
        columns,
        features,
        np.argsort(columns[features]),
        grad_hess,
        TreeParams(5, 2.0, 1.0),
    )
    assert tree.apply(columns) == pytest.approx(expected)


def test_boosting_is_independent_of_stage_size_and_rejects_too_few_rounds(
    training, unseen, monkeypatch
):
    baseline_scores = predict_scores(BoostedTrees(rounds=24).fit(training), unseen)
    monkeypatch.setattr("clicksieve.models.boosting.ROUNDS_PER_STAGE", 10)
    assert (
        predict_scores(BoostedTrees(rounds=24).fit(training), unseen).tolist()
        == baseline_scores.tolist()
    )
    with pytest.raises(ValueError, match="at least 20 rounds"):
        BoostedTrees(rounds=19)


def test_early_stopping_respects_patience_and_keeps_best_round(training, unseen):
    model, loss_curve = BoostedTrees(rate=0.9, depth=4).fit_until_stalled(
        training, unseen, patience=2
    )
    best_round = min(loss_curve, key=lambda losses: losses.test_loss)
    assert [losses.round_no for losses in loss_curve] == list(
        range(1, best_round.round_no + 3)
    )
    scored_pdf = to_pandas(model.predict(unseen))
    losses = -np.log(
        scored_pdf.score.where(scored_pdf[LABEL] == 1, 1 - scored_pdf.score)
    )
    assert losses.groupby(scored_pdf[LABEL]).mean().mean() == pytest.approx(
        best_round.test_loss
    )
    assert (
        best_round.test_loss < math.log(2)
        and loss_curve[-1].train_loss < loss_curve[0].train_loss
    )


def test_value_at_threshold_goes_left_and_tied_score_predicts_negative(spark):
    df = create_small_df(
        spark,
        [(4, 0, 2), (4, 0, 3), (5, 2, 3), (5, 3, 2)],
        "ip_clicks long, hour long, app long",
    )
    assert [row[3:] for row in sorted(count_rows(SMALL_FOREST.predict(df)))] == [
        (2.125 / 3, 1.0),
        (0.5, 0.0),
        (0.25, 0.0),
        (1.75 / 3, 1.0),
    ]


@pytest.mark.parametrize(
    ("kind", "options"),
    [
        (RandomForestClassifier, {"numTrees": 50, "maxDepth": 10}),
        (GBTClassifier, {"maxIter": 2}),
        (LinearSVC, {"maxIter": 5}),
    ],
)
def test_native_spark_ml_pipeline_can_be_loaded_and_overwritten(
    spark, unseen, tmp_path, kind, options
):
    model_path = str(tmp_path / "pipeline")
    classifier = kind(featuresCol=FEATURE_VECTOR, labelCol=LABEL, **options)
    pipeline_model = Pipeline(stages=[build_assembler(FEATURES), classifier]).fit(
        make_noisy_df(spark, seed=1)
    )
    pipeline_model.save(model_path)
    predictions_df = load_model(spark, model_path).predict(unseen).drop("score")
    assert count_rows(predictions_df) == count_rows(
        pipeline_model.transform(unseen).select(predictions_df.columns)
    )
    if kind is RandomForestClassifier:
        forest = Forest.from_pipeline(spark, FittedPipeline(pipeline_model))
        assert predict_scores(forest, unseen) == pytest.approx(
            predict_scores(FittedPipeline(pipeline_model), unseen), abs=1e-12
        )
    save_model(spark, SMALL_FOREST, model_path)
    assert load_model(spark, model_path) == SMALL_FOREST


def test_save_model_overwrites_atomically(spark, tmp_path, monkeypatch):
    model_path = str(tmp_path / "model")
    new_forest = Forest((Node(0, 1, "leaf", 0.0, 1 / 3),), features=("y", "x"))
    save_model(spark, SMALL_FOREST, model_path)
    fail_once(monkeypatch, files, "swap_in")
    with pytest.raises(InterruptedError):
        save_model(spark, new_forest, model_path)
    assert load_model(spark, model_path) == SMALL_FOREST
    save_model(spark, new_forest, model_path)
    assert load_model(spark, model_path) == new_forest
    assert [path.name for path in Path(model_path).glob("[!.]*")] == [MODEL_FILE]


@pytest.mark.parametrize(
    ("nodes", "message"),
    [
        ((), "between 1 and"),
        (SMALL_FOREST.nodes[:-1], "tree 2 lacks node 3"),
        (SMALL_FOREST.nodes[1:], "tree 0 lacks node 1"),
        ((Node(0, 1, "attributed_time", 1.0, 0.5),), "unknown feature"),
    ],
)
def test_invalid_forest_is_rejected(nodes, message):
    with pytest.raises(ValueError, match=message):
        replace(SMALL_FOREST, nodes=nodes)
