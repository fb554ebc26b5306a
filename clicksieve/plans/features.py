"""Queries that build feature tables and persist click counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.jobs.count_store import (
    merge_history_counts,
    merge_upload_counts,
    running_counts,
    build_sorted_count_table,
)
from clicksieve.operators.cleaning import filter_countable_clicks
from clicksieve.operators.counts import wrap_counts
from clicksieve.operators.features import with_alternative_features, with_model_features
from clicksieve.plans.inputs import (
    read_labelled_clicks,
    get_output_warehouse,
    read_unlabelled_clicks,
)
from clicksieve.schema import (
    ALTERNATIVE_FEATURES,
    LABEL,
    MODEL_FEATURES,
    SCORING_COLUMNS,
    UPLOAD_ID,
)
from clicksieve.sources.datasets import read_dataset


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: the 14 model features and the label for every click with non-null keys."""
    return _build_training_table(
        filter_countable_clicks(read_dataset(spark, data_dir, "train_clicks"))
    )


def train_features_wrap16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from complete clicks with 16-bit count overflow, for models trained that way."""
    return wrap_counts(
        _build_training_table(read_labelled_clicks(spark, data_dir)), bits=16
    )


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring table: IDs, timestamp and model features of each complete click, with counts per upload."""
    return with_model_features(
        read_unlabelled_clicks(spark, data_dir), by=[UPLOAD_ID]
    ).select(UPLOAD_ID, *SCORING_COLUMNS)


def alt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alternative training table, with fine-grained time fields and four per-IP click counts."""
    clicks = filter_countable_clicks(read_dataset(spark, data_dir, "train_clicks"))
    return with_alternative_features(clicks).select(*ALTERNATIVE_FEATURES, LABEL)


def count_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven click counts of the training data to a lookup table for later scoring."""
    counts = build_sorted_count_table(read_labelled_clicks(spark, data_dir))
    return get_output_warehouse(spark, output_dir).table("click_counts").replace(counts)


def count_tables_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training data's counts, then merge each upload incrementally without recomputing the history."""
    table = running_counts(get_output_warehouse(spark, output_dir))
    merge_history_counts(read_labelled_clicks(spark, data_dir), table)
    merge_upload_counts(read_unlabelled_clicks(spark, data_dir), table)
    return table.read()


def _build_training_table(clicks: DataFrame) -> DataFrame:
    return with_model_features(clicks).select(
        *MODEL_FEATURES, col(LABEL).cast("double")
    )
