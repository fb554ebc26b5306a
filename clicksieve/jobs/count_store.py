"""Persisted click counts, either saved with a model for scoring or updated incrementally per upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicksieve.models.store import load_stored_model
from clicksieve.operators.counts import (
    COUNT_MERGE_RULE,
    COUNT_TABLE_SCHEMA,
    build_count_table,
)
from clicksieve.operators.features import with_model_features
from clicksieve.schema import UPLOAD_ID
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize_partitions
from clicksieve.sources.tables import (
    BatchId,
    MergeOnReadTable,
    MergeRule,
    VersionedParquetTable,
)
from clicksieve.sources.warehouse import Warehouse

RUNNING_COUNTS_TABLE = "running_counts"

_HISTORY_BATCH = BatchId("history", 0)
_COUNTS_PREFIX = "_counts-"


def get_model_counts_table(
    spark: SparkSession, model_location: str, model_id: str
) -> VersionedParquetTable:
    """Return the training counts table in a model's directory, keyed by model ID so later models cannot reuse it."""
    return VersionedParquetTable(spark, f"{model_location}/{_COUNTS_PREFIX}{model_id}")


def save_model_counts(
    training_clicks: DataFrame, model_location: str, model_id: str
) -> None:
    """Save the training counts alongside the model. ``model_id`` is the ID assigned by ``save_model``."""
    get_model_counts_table(
        training_clicks.sparkSession, model_location, model_id
    ).replace(build_sorted_count_table(training_clicks))


def list_stale_count_dirs(spark: SparkSession, model_location: str) -> list[str]:
    """List the count directories of replaced models. They are no longer read and are safe to delete."""
    dir_names = [
        name
        for name in files.list_names(spark, model_location)
        if name.startswith(_COUNTS_PREFIX)
    ]
    current_dir_name = (
        dir_names
        and f"{_COUNTS_PREFIX}{load_stored_model(spark, model_location).model_id}"
    )
    return [
        f"{model_location}/{name}" for name in dir_names if name != current_dir_name
    ]


def build_sorted_count_table(clicks: DataFrame) -> DataFrame:
    """Build a count table sorted by feature within partitions, enabling data skipping when filtering by feature."""
    return build_count_table(clicks).sortWithinPartitions("feature")


def score_with_model_counts(clicks: DataFrame, model_location: str) -> DataFrame:
    """Score clicks using the counts saved with the model, so that predictions do not depend on batching."""
    spark = clicks.sparkSession
    model, model_id = load_stored_model(spark, model_location)
    counts_table = get_model_counts_table(spark, model_location, model_id)
    if not counts_table.folders():
        raise FileNotFoundError(
            f"no training counts were stored for the model that is now at {model_location}"
        )
    return model.predict(with_model_features(clicks, counts=counts_table.read()))


def running_counts(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table of counts over historical data and merged uploads, with each count's last upload ID."""
    return warehouse.merged_table(
        RUNNING_COUNTS_TABLE,
        f"{COUNT_TABLE_SCHEMA}, last_upload_id bigint",
        MergeRule(
            COUNT_MERGE_RULE.keys,
            {**COUNT_MERGE_RULE.aggregates, "last_upload_id": "max(last_upload_id)"},
        ),
    )


def merge_history_counts(clicks: DataFrame, table: MergeOnReadTable) -> None:
    """Backfill ``running_counts`` from the training log. This operation is idempotent."""
    table.merge(
        build_count_table(clicks).withColumn(
            "last_upload_id", lit(None).cast("bigint")
        ),
        _HISTORY_BATCH,
    )


def merge_upload_counts(clicks: DataFrame, table: MergeOnReadTable) -> None:
    """Idempotently merge each upload's counts into ``running_counts``, in ascending upload ID order."""
    counts_df = (
        build_count_table(clicks, by=[UPLOAD_ID])
        .withColumn("last_upload_id", col(UPLOAD_ID))
        .drop(UPLOAD_ID)
    )
    for upload_id, upload_counts_df in materialize_partitions(
        counts_df, "last_upload_id"
    ).items():
        table.merge(upload_counts_df, BatchId.upload(upload_id))
