"""Online mode: score unlabelled clicks with the saved model and publish the predictions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from clicksieve.models.base import Model
from clicksieve.models.store import load_model
from clicksieve.operators.counts import wrap_counts
from clicksieve.operators.features import with_model_features
from clicksieve.operators.parsing import require_none_rejected
from clicksieve.schema import (
    CATEGORICAL_FIELDS,
    LABEL,
    PREDICTION,
    PREDICTION_COLUMNS,
    SCORE_LAYOUT,
    UPLOAD_ID,
    build_schema,
)
from clicksieve.sources import files
from clicksieve.sources.csv_files import export_csv, read_export, read_uploads
from clicksieve.sources.scratch import materialize_partitions
from clicksieve.sources.tables import (
    BatchId,
    MergeOnReadTable,
    MergeRule,
    VersionedParquetTable,
)
from clicksieve.sources.warehouse import Warehouse

PREDICTIONS_TABLE = "predictions"
CURRENT_PREDICTIONS_TABLE = "current_predictions"

# When deduplicating by click_id, keep the row that sorts last by these columns.
_PRECEDENCE_COLUMNS = (UPLOAD_ID, "click_time", "ip", *CATEGORICAL_FIELDS)
_CURRENT_COLUMNS = (*SCORE_LAYOUT.fields, UPLOAD_ID, PREDICTION, "times_sent")
_LATEST_RECORD_EXPR = f"max(struct({', '.join(_PRECEDENCE_COLUMNS)}, {PREDICTION}))"
_LATEST_PER_CLICK_RULE = MergeRule(
    ["click_id"],
    {
        **{name: f"{_LATEST_RECORD_EXPR}.{name}" for name in _CURRENT_COLUMNS[1:-1]},
        "times_sent": "sum(times_sent)",
    },
)


def score_batch(
    clicks: DataFrame,
    model: Model,
    by: Sequence[str] = (),
    count_bits: int | None = None,
) -> DataFrame:
    """Score complete click records, computing count features within the batch, grouped by the ``by`` columns.

    If the model was trained on counts that overflowed at a fixed bit width, pass that width as ``count_bits``.
    """
    features_df = with_model_features(clicks, by)
    return model.predict(
        wrap_counts(features_df, count_bits) if count_bits else features_df
    )


def score_uploads(clicks: DataFrame, model: Model) -> DataFrame:
    """Score each upload as an independent batch, using a single query plan."""
    return score_batch(clicks, model, by=[UPLOAD_ID])


def measure_count_overflow_impact(
    clicks: DataFrame, model: Model, count_bits: int
) -> DataFrame:
    """Measure how count overflow affects a labelled batch, grouped by the number of overflowed counts per click.

    Returns the number of clicks, downloads, changed predictions, and correct predictions with and without overflow.
    """
    baseline_df = score_batch(clicks, model).withColumnRenamed(PREDICTION, "_whole")
    comparison_df = model.predict(wrap_counts(baseline_df, count_bits))
    return comparison_df.groupBy("wrapped_counts").agg(
        count("*").alias("clicks"),
        F.sum(LABEL).alias("downloads"),
        count_if(col("_whole") != col(PREDICTION)).alias("changed_predictions"),
        count_if(col("_whole") == col(LABEL)).alias("right_if_whole"),
        count_if(col(PREDICTION) == col(LABEL)).alias("right_if_wrapped"),
    )


def score_files(
    spark: SparkSession,
    csv_location: str,
    model_location: str,
    table_name: str = PREDICTIONS_TABLE,
    warehouse: Warehouse | None = None,
    strict: bool = False,
    count_bits: int | None = None,
    loaded_clicks: DataFrame | None = None,
) -> DataFrame:
    """Score unlabelled CSV files with a saved model of any type, then overwrite and return the predictions table.

    The files and optional ``loaded_clicks``, which must be complete records, are scored as one batch.
    If ``count_bits`` is set, counts wrap around at that bit width.
    Rejected rows are written to ``<table_name>_quarantine``. With ``strict``, any rejected row fails the job.
    """
    warehouse = warehouse or Warehouse(spark)
    model = load_model(spark, model_location)
    lines = read_uploads(spark, csv_location, SCORE_LAYOUT)
    rejected_df = warehouse.table(f"{table_name}_quarantine").replace(lines.rejected())
    if strict:
        require_none_rejected(rejected_df)
    clicks = lines.good().select(*SCORE_LAYOUT.fields)
    if loaded_clicks is not None:
        clicks = clicks.union(loaded_clicks.select(*SCORE_LAYOUT.fields))
    return publish_predictions(
        score_batch(clicks, model, count_bits=count_bits), warehouse.table(table_name)
    )


def publish_predictions(
    scored_df: DataFrame, table: VersionedParquetTable
) -> DataFrame:
    """Stage predictions as CSV, overwrite the table from the staged files, and return its contents.

    Each run uses a unique staging directory, so files left by a killed run cannot conflict with other runs.
    """
    predictions_df = scored_df.select(*PREDICTION_COLUMNS)
    with files.ManagedFolder(table.spark, table.location, "staging") as staging_dir:
        export_csv(predictions_df, staging_dir)
        return table.replace(
            read_export(table.spark, staging_dir, predictions_df.schema)
        )


def publish_each_upload(
    scored_df: DataFrame, table: VersionedParquetTable
) -> Iterator[tuple[int, DataFrame]]:
    """Publish scored uploads in ascending ID order, yielding each upload ID with the resulting table snapshot."""
    for upload_id, predictions_df in materialize_partitions(
        scored_df.select(UPLOAD_ID, *PREDICTION_COLUMNS), UPLOAD_ID
    ).items():
        yield upload_id, publish_predictions(predictions_df, table)


def current_predictions(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the table holding the latest prediction and submission count for each click_id."""
    return warehouse.merged_table(
        CURRENT_PREDICTIONS_TABLE,
        build_schema(*_CURRENT_COLUMNS),
        _LATEST_PER_CLICK_RULE,
    )


def upsert_predictions(scored_df: DataFrame, table: MergeOnReadTable) -> None:
    """Upsert scored uploads into ``current_predictions`` one at a time. Idempotent and order-independent.

    The table is compacted afterwards to avoid a shuffle on read.
    """
    latest_df = _LATEST_PER_CLICK_RULE(
        scored_df.withColumn("times_sent", lit(1)), UPLOAD_ID
    )
    for upload_id, upload_df in materialize_partitions(latest_df, UPLOAD_ID).items():
        table.merge(upload_df, BatchId.upload(upload_id))
    table.compact()
