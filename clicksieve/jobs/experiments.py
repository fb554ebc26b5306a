"""Compare classifiers and preprocessing variants on a shared train/test split."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clicksieve.models.base import Learner
from clicksieve.models.boosting import FULL_ROUNDS, BoostedTrees
from clicksieve.models.linear import LinearSvm
from clicksieve.models.pipelines import (
    TREE_BINS,
    DecisionTree,
    LogisticRegression,
    RandomForest,
)
from clicksieve.models.training_set import MAX_TRAINING_ROWS, TrainingSet
from clicksieve.operators.balancing import LabelledRows, upsample
from clicksieve.operators.copies import collapse_duplicates
from clicksieve.operators.evaluation import hard_metrics
from clicksieve.operators.features import (
    build_model_features,
    with_alternative_features,
)
from clicksieve.operators.smote import smote
from clicksieve.operators.splitting import Split, train_test_split
from clicksieve.operators.stacking import union_all
from clicksieve.schema import (
    ALTERNATIVE_FEATURES,
    CATEGORICAL_FIELDS,
    LABEL,
    MODEL_FEATURES,
)
from clicksieve.session import map_concurrently, once, run_concurrently
from clicksieve.sources.scratch import materialize

EXPERIMENT_SEED = 27


@dataclass(frozen=True)
class ExperimentData:
    """A preprocessed split: training data, feature names, and a callable that materializes the test set."""

    training: LabelledRows
    features: Sequence[str]
    store_test: Callable[[], DataFrame]


PrepareFn = Callable[[Split, int], ExperimentData]


def build_standard_learners(
    rounds: int = FULL_ROUNDS, bins: int = TREE_BINS, max_rows: int = MAX_TRAINING_ROWS
) -> dict[str, Learner]:
    """Return the five candidate classifiers, slowest first."""
    return {
        "boosted_trees": BoostedTrees(rounds=rounds, max_rows=max_rows),
        "random_forest": RandomForest(bins=bins),
        "decision_tree": DecisionTree(bins=bins),
        "linear_svm": LinearSvm(),
        "logistic_regression": LogisticRegression(),
    }


def unbalanced_raw(split: Split, seed: int) -> ExperimentData:
    """Prepare raw categorical features without resampling the training set."""
    return _build_raw_experiment_data(split, split.training)


def downsample_raw(split: Split, seed: int) -> ExperimentData:
    """Prepare raw categorical features, downsampling negatives to match the positive count."""
    return _build_raw_experiment_data(split, split.downsampled().training)


def prepare_upsampled_raw(split: Split, seed: int) -> ExperimentData:
    """Prepare raw categorical features, upsampling positives to match the negative count."""
    raw_training = LabelledRows(
        split.training.rows.select(*CATEGORICAL_FIELDS, LABEL), split.training.counts
    )
    return _build_raw_experiment_data(split, upsample(raw_training, seed))


def prepare_smote_raw(split: Split, seed: int) -> ExperimentData:
    """Prepare raw categorical features, generating SMOTE positives from the training set only."""
    return _build_raw_experiment_data(split, smote(split.training, seed))


def prepare_alt_features(split: Split, seed: int) -> ExperimentData:
    """Downsample, then compute the alternative features separately for the training and test sets."""
    balanced = split.downsampled().training
    training = LabelledRows(
        with_alternative_features(materialize(balanced.rows)), balanced.counts
    )
    return ExperimentData(
        training,
        ALTERNATIVE_FEATURES,
        lambda: _materialize_features(
            with_alternative_features(split.test), ALTERNATIVE_FEATURES
        ),
    )


def prepare_final_features(split: Split, seed: int) -> ExperimentData:
    """Prepare the 14 model features, computed over all clicks before downsampling."""
    spark = split.rows.sparkSession
    balanced, features = run_concurrently(
        spark, split.downsampled, lambda: build_model_features(split.rows)
    )
    training = LabelledRows(
        features.attach(balanced.training.rows), balanced.training.counts
    )
    return ExperimentData(
        training,
        MODEL_FEATURES,
        lambda: _materialize_features(features.attach(split.test), MODEL_FEATURES),
    )


def compare_learners(
    clicks: DataFrame,
    preparations: Mapping[str, PrepareFn],
    learners: Mapping[str, Learner],
    seed: int = EXPERIMENT_SEED,
    metrics_fn: Callable[[DataFrame], DataFrame] = hard_metrics,
    max_rows: int | None = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit and evaluate every learner on every preprocessing variant, using one split of the complete click records.

    Returns one row per ``variant`` and ``model`` with the boosting ``rounds``, ``n_train`` and the test metrics.
    All learners in a variant share the same sample of at most ``max_rows`` training rows. Fits run concurrently,
    since each is a long sequence of short steps. Test sets are materialized lazily, so they do not delay fitting.
    """
    spark = clicks.sparkSession
    split = train_test_split(
        clicks, seed, as_counts=set(clicks.columns) <= {*CATEGORICAL_FIELDS, LABEL}
    )
    split.training.counts.require_rare_positives()

    def prepare_variant(
        prepare_fn: PrepareFn,
    ) -> tuple[TrainingSet, Callable[[], DataFrame]]:
        data = prepare_fn(split, seed)
        return TrainingSet.of(data.training, data.features, max_rows), once(
            data.store_test
        )

    data_by_variant = dict(
        zip(
            preparations,
            map_concurrently(spark, prepare_variant, preparations.values()),
        )
    )

    def fit_and_evaluate(experiment: tuple[str, str]) -> DataFrame:
        model_name, variant = experiment
        training, get_test_df = data_by_variant[variant]
        learner = learners[model_name]
        if isinstance(learner, BoostedTrees):
            model, scored_df = learner.fit_and_predict(training, get_test_df)
            rounds = len(model.trees)
        else:
            scored_df = learner.fit(training).predict(get_test_df())
            rounds = None
        metadata_cols = {
            "variant": lit(variant),
            "model": lit(model_name),
            "rounds": lit(rounds).cast("int"),
            "n_train": lit(training.size).cast("bigint"),
        }
        return materialize(metrics_fn(scored_df)).withColumns(metadata_cols)

    return union_all(
        map_concurrently(spark, fit_and_evaluate, product(learners, preparations))
    )


def _build_raw_experiment_data(split: Split, training: LabelledRows) -> ExperimentData:
    """Build experiment data from raw categorical features, with a deduplicated test set.

    A few category combinations account for most clicks, so each is scored once and weighted by its row count.
    """
    return ExperimentData(
        training,
        CATEGORICAL_FIELDS,
        lambda: materialize(
            collapse_duplicates(split.test.select(*CATEGORICAL_FIELDS, LABEL))
        ),
    )


def _materialize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return materialize(df.select(*features, LABEL))
