"""Offline mode: train a classifier on labelled clicks, evaluate it on a held-out test set, and deploy it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from clicksieve.models.base import Learner, Model
from clicksieve.models.forest import Forest
from clicksieve.models.linear import LinearModel, Loss, fit_linear
from clicksieve.models.pipelines import PRODUCTION_FOREST
from clicksieve.models.store import load_model, save_model
from clicksieve.models.training_set import MAX_TRAINING_ROWS, WEIGHT, TrainingSet
from clicksieve.operators.balancing import (
    ClassBalanceError,
    ClassCounts,
    LabelledRows,
    downsample,
)
from clicksieve.operators.cleaning import filter_complete_clicks
from clicksieve.operators.evaluation import hard_metrics
from clicksieve.operators.features import (
    FeatureSet,
    build_model_features,
    with_model_features,
)
from clicksieve.operators.parsing import FILE_KEY, require_none_rejected
from clicksieve.operators.splitting import ROLE, TEST, BalancedSplit, train_test_split
from clicksieve.schema import (
    LABEL,
    LINE_NO,
    MODEL_FEATURES,
    PREDICTION,
    SCORE,
    TRAIN_LAYOUT,
)
from clicksieve.session import run_concurrently, create_small_df
from clicksieve.sources.csv_files import read_uploads
from clicksieve.sources.scratch import materialize
from clicksieve.sources.tables import BatchId, VersionedParquetTable
from clicksieve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PRODUCTION_SEED = 1
TRAINING_QUARANTINE_TABLE = "training_quarantine"

# Allows for floating-point differences between two ways of averaging the same leaf values.
SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PreparedClicks:
    """A downsampled train/test split, with model features computed over all clicks before splitting."""

    split: BalancedSplit
    features: FeatureSet

    @classmethod
    def of(
        cls, clicks: DataFrame, seed: int, identity: Sequence[str] = ()
    ) -> PreparedClicks:
        split, features = run_concurrently(
            clicks.sparkSession,
            lambda: train_test_split(clicks, seed, identity=identity).downsampled(),
            lambda: build_model_features(clicks),
        )
        return cls(split, features)

    def training_set(self, max_rows: int | None = None) -> TrainingSet:
        return training_set(self.split.training, self.features, max_rows)

    def test_rows(self) -> DataFrame:
        return self.features.attach(self.split.test)


@dataclass(frozen=True)
class TrainingRun:
    """A fitted model with its scored test set and the ``hard_metrics`` computed on that set."""

    data: PreparedClicks
    model: Model
    scored_test: DataFrame
    metrics: Row

    @classmethod
    def evaluate(cls, data: PreparedClicks, model: Model) -> TrainingRun:
        scored_df = materialize(model.predict(data.test_rows()))
        metrics = hard_metrics(scored_df).first()
        logger.info("hard AUC on %d test rows: %s", metrics.n_test, metrics.hard_auc)
        return cls(data, model, scored_df, metrics)

    def all_rows(self) -> DataFrame:
        """Return all clicks with their features and split role. Score and prediction are null for non-test rows."""
        non_test_df = self.data.features.attach(
            self.data.split.rows.filter(col(ROLE) != TEST)
        )
        return self.scored_test.unionByName(non_test_df, allowMissingColumns=True)

    def require_same_scores(self, other: Model) -> None:
        """Raise if another model, such as a reloaded copy, differs on any test row by more than ``SCORE_TOLERANCE``."""
        rescored_df = other.predict(
            self.scored_test.drop(PREDICTION).withColumnRenamed(SCORE, "expected")
        )
        mismatch_count = rescored_df.agg(
            count_if(F.abs(col(SCORE) - col("expected")) > SCORE_TOLERANCE)
        ).first()[0]
        if mismatch_count:
            raise RuntimeError(f"the two models disagree on {mismatch_count} test rows")


def training_set(
    balanced: LabelledRows, features: FeatureSet, max_rows: int | None = None
) -> TrainingSet:
    """Build a training set by adding the model features to class-balanced clicks."""
    return TrainingSet.of(
        LabelledRows(features.attach(balanced.rows), balanced.counts),
        MODEL_FEATURES,
        max_rows,
    )


def train(
    clicks: DataFrame,
    learner: Learner,
    seed: int,
    max_rows: int | None = MAX_TRAINING_ROWS,
) -> TrainingRun:
    """Hold out 25% of the complete click records, fit on the downsampled remainder, and report the hard-label AUC.

    Training uses a uniform sample of at most ``max_rows`` rows, or all rows if None. The test set is not sampled.
    """
    data = PreparedClicks.of(clicks, seed)
    return TrainingRun.evaluate(data, learner.fit(data.training_set(max_rows)))


def train_and_save(
    clicks: DataFrame, model_location: str, identity: Sequence[str] = ()
) -> TrainingRun:
    """Train and evaluate the production random forest, overwriting the saved model only as the final step."""
    spark = clicks.sparkSession
    data = PreparedClicks.of(clicks, PRODUCTION_SEED, identity)
    forest = Forest.from_pipeline(spark, PRODUCTION_FOREST.fit(data.training_set()))
    run = TrainingRun.evaluate(data, forest)
    save_model(spark, forest, model_location)
    return run


def train_from_files(
    spark: SparkSession,
    csv_location: str,
    model_location: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> TrainingRun:
    """Train on labelled CSV files as a single batch and overwrite the saved model.

    Rejected rows are written to ``training_quarantine``. With ``strict``, any rejected row fails the job.
    The train/test split depends on file contents, not on file names or paths.
    """
    lines = read_uploads(spark, csv_location, TRAIN_LAYOUT)
    rejected_df = (
        (warehouse or Warehouse(spark))
        .table(TRAINING_QUARANTINE_TABLE)
        .replace(lines.rejected())
    )
    if strict:
        require_none_rejected(rejected_df)
    return train_and_save(
        lines.good_with_file_keys(), model_location, identity=(FILE_KEY, LINE_NO)
    )


def retrain(table: VersionedParquetTable, model_location: str) -> TrainingRun:
    """Retrain the production random forest from scratch on a table, save it, and evaluate the reloaded model."""
    spark = table.spark
    data = PreparedClicks.of(filter_complete_clicks(table.read()), PRODUCTION_SEED)
    save_model(
        spark,
        Forest.from_pipeline(spark, PRODUCTION_FOREST.fit(data.training_set())),
        model_location,
    )
    return TrainingRun.evaluate(data, load_model(spark, model_location))


def refresh_model(
    table: VersionedParquetTable,
    new_clicks: DataFrame,
    model_location: str,
    batch: BatchId | None = None,
) -> TrainingRun:
    """Append labelled clicks to the training table and ``retrain``. The append is idempotent if ``batch`` is given."""
    table.append(new_clicks, batch)
    return retrain(table, model_location)


def rank_features(clicks: DataFrame, seed: int = PRODUCTION_SEED) -> DataFrame:
    """Rank features by impurity-based importance in a production random forest fitted on all downsampled clicks."""
    spark = clicks.sparkSession
    balanced, features = run_concurrently(
        spark,
        lambda: downsample(LabelledRows.of(clicks), seed),
        lambda: build_model_features(clicks),
    )
    importances = PRODUCTION_FOREST.fit(
        training_set(balanced, features)
    ).classifier.featureImportances
    ranked = sorted(
        zip(MODEL_FEATURES, importances.toArray()), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (name, balanced.counts.total, importance, rank_no)
        for rank_no, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, n_train bigint, importance double, rank_no bigint"
    )


def fit_class_balanced(clicks: DataFrame, loss: Loss) -> LinearModel:
    """Fit a linear model on all complete click records, balancing classes by weighting rather than downsampling."""
    features_df = materialize(
        with_model_features(clicks).select(*MODEL_FEATURES, LABEL)
    )
    class_counts = ClassCounts.of(features_df)
    if not class_counts.positives or not class_counts.negatives:
        raise ClassBalanceError(f"cannot weigh {class_counts} against each other")
    weight = when(col(LABEL) == 1, 1.0).otherwise(
        class_counts.positives / class_counts.negatives
    )
    return fit_linear(features_df.withColumn(WEIGHT, weight), MODEL_FEATURES, loss)
