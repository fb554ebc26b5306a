"""Train/test splitting and class balancing of the labelled clicks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from clicksieve.functions.calendar import time_fields
from clicksieve.jobs.experiments import EXPERIMENT_SEED
from clicksieve.jobs.training import PRODUCTION_SEED, PreparedClicks
from clicksieve.operators.balancing import (
    ClassCounts,
    LabelledRows,
    downsample,
    upsample,
)
from clicksieve.operators.cleaning import positives
from clicksieve.operators.features import with_alternative_features
from clicksieve.operators.neighbours import nearest_neighbours
from clicksieve.operators.smote import smote
from clicksieve.operators.splitting import ROLE, TEST, TRAIN, UNUSED, train_test_split
from clicksieve.operators.stacking import union_all
from clicksieve.plans.inputs import read_labelled_clicks, get_output_warehouse
from clicksieve.schema import (
    IP_COUNT_KEYS,
    TIME_FIELDS,
    CATEGORICAL_FIELDS,
    LABEL,
    MODEL_FEATURES,
)
from clicksieve.session import map_concurrently
from clicksieve.sources.datasets import read_dataset
from clicksieve.sources.scratch import checkpoint, materialize

logger = logging.getLogger(__name__)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = EXPERIMENT_SEED,
) -> DataFrame:
    """Split the full click log into exactly 75% training and 25% test rows, and write each split to a table."""
    clicks = read_dataset(spark, data_dir, "train_clicks")
    split = train_test_split(clicks, seed)
    warehouse = get_output_warehouse(spark, output_dir)

    def write_split(role: str) -> DataFrame:
        stored_df = warehouse.table(f"{role}_side").replace(
            split.with_role(role).select(*clicks.columns)
        )
        return stored_df.withColumn("side", lit(role))

    return union_all(map_concurrently(spark, write_split, (TRAIN, TEST)))


def downsample_majority(
    spark: SparkSession, data_dir: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Return all positives (downloads) and an equally sized random sample of the negatives."""
    return _log_class_counts(
        downsample(LabelledRows.of(read_labelled_clicks(spark, data_dir)), seed).rows
    )


def upsample_minority(
    spark: SparkSession, data_dir: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Return all negatives and an equal number of positives (downloads) sampled with replacement."""
    return _log_class_counts(
        upsample(LabelledRows.of(read_labelled_clicks(spark, data_dir)), seed).rows
    )


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each positive among the positives, using raw categorical codes."""
    return nearest_neighbours(
        positives(read_labelled_clicks(spark, data_dir)).select(*CATEGORICAL_FIELDS)
    )


def smote_balance(
    spark: SparkSession, data_dir: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Balance the classes with SMOTE, adding synthetic positives interpolated between neighbouring real ones."""
    return smote(LabelledRows.of(read_labelled_clicks(spark, data_dir)), seed).rows


def balanced_feature_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = PRODUCTION_SEED,
) -> DataFrame:
    """Write feature vectors as a balanced training set and an unresampled test set. Also return the unused rows."""
    prepared = PreparedClicks.of(read_labelled_clicks(spark, data_dir), seed)
    warehouse = get_output_warehouse(spark, output_dir)
    # Join once for both sets: each join scans the full split and all counts, no matter how small the set is.
    used_df = prepared.features.attach(prepared.split.rows.filter(col(ROLE) != UNUSED))
    train_test_df = materialize(used_df.select(*MODEL_FEATURES, LABEL, ROLE))

    def assemble_vectors(df: DataFrame) -> DataFrame:
        vector = array(*MODEL_FEATURES).cast("array<double>").alias("feature_vector")
        return df.select(vector, col(LABEL).cast("double"), ROLE)

    def write_split(role: str) -> DataFrame:
        stored_df = warehouse.table(f"{role}_set").replace(
            assemble_vectors(train_test_df.filter(col(ROLE) == role))
        )
        logger.info("%s set: %s", role, ClassCounts.of(stored_df))
        return stored_df

    unused_df = prepared.features.attach(prepared.split.with_role(UNUSED))
    return union_all(
        [
            *map_concurrently(spark, write_split, (TRAIN, TEST)),
            assemble_vectors(unused_df),
        ]
    )


def alt_features_by_side(
    spark: SparkSession, data_dir: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Split and downsample, then compute the alternative features per split to prevent train/test leakage."""
    split = train_test_split(read_labelled_clicks(spark, data_dir), seed).downsampled()
    # The counts and joins scan the train and test rows three times, so materialize them once. A checkpoint preserves
    # partitioning: Spark would pack several such narrow Parquet files into one task, enlarging its aggregation.
    train_test_df = checkpoint(
        split.rows.filter(col(ROLE) != UNUSED).select(
            "ip", *CATEGORICAL_FIELDS, "click_time", LABEL, ROLE
        )
    )
    used_df = with_alternative_features(train_test_df, by=[ROLE])
    unused_df = split.with_role(UNUSED).withColumns(time_fields(TIME_FIELDS))
    combined_df = used_df.unionByName(unused_df, allowMissingColumns=True)
    return combined_df.select(
        "ip", *CATEGORICAL_FIELDS, *TIME_FIELDS, LABEL, ROLE, *IP_COUNT_KEYS
    )


def _log_class_counts(df: DataFrame) -> DataFrame:
    """Log the class counts after balancing. Counting needs an extra scan, so skip it unless INFO logging is on."""
    if logger.isEnabledFor(logging.INFO):
        logger.info("after balancing: %s", ClassCounts.of(df))
    return df
