"""Input readers and the output warehouse shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from clicksieve.jobs.loading import Upload
from clicksieve.jobs.scoring import score_uploads
from clicksieve.models.forest import Forest
from clicksieve.models.store import load_model
from clicksieve.operators.cleaning import filter_complete_clicks
from clicksieve.schema import LAYOUTS, UPLOAD_ID, Layout
from clicksieve.session import map_concurrently
from clicksieve.sources.archive import RestoredFiles, restore_files
from clicksieve.sources.datasets import read_archive, read_dataset, serving_model_path
from clicksieve.sources.scratch import scratch_path
from clicksieve.sources.warehouse import Warehouse

MAX_SUBMISSIONS = 100_000


def read_labelled_clicks(
    spark: SparkSession, data_dir: str, name: str = "train_clicks"
) -> DataFrame:
    """Read a labelled click table, dropping incomplete rows."""
    return filter_complete_clicks(read_dataset(spark, data_dir, name))


def read_unlabelled_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clicks uploaded for scoring, dropping incomplete rows."""
    return filter_complete_clicks(read_dataset(spark, data_dir, "score_clicks"))


def load_serving_model(spark: SparkSession, data_dir: str) -> Forest:
    return load_model(spark, serving_model_path(data_dir))


def load_scored_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled clicks with the serving model, treating each upload as a separate batch."""
    return score_uploads(
        read_unlabelled_clicks(spark, data_dir), load_serving_model(spark, data_dir)
    )


def restore_uploaded_files(
    spark: SparkSession, data_dir: str, layout: Layout
) -> RestoredFiles:
    """Restore the archived uploads of the given layout as CSV files."""
    return restore_files(read_archive(spark, data_dir, layout))


def get_upload_locations(
    spark: SparkSession, data_dir: str
) -> dict[tuple[Layout, int], str]:
    """Return the CSV location of every archived upload, keyed by layout and upload ID."""
    restored = map_concurrently(
        spark, lambda layout: restore_uploaded_files(spark, data_dir, layout), LAYOUTS
    )
    return {
        (layout, upload_id): location
        for layout, files in zip(LAYOUTS, restored)
        for upload_id, location in files.uploads.items()
    }


def submissions(spark: SparkSession, data_dir: str) -> list[Row]:
    """Collect user submissions to the driver, oldest first. Each row triggers its own Spark jobs."""
    uploads = read_dataset(spark, data_dir, "uploads").select(
        UPLOAD_ID, "mode", "table_name"
    )
    rows = uploads.orderBy(UPLOAD_ID).limit(MAX_SUBMISSIONS + 1).collect()
    if len(rows) > MAX_SUBMISSIONS:
        raise ValueError(f"one run handles at most {MAX_SUBMISSIONS} submissions")
    return rows


def list_named_uploads(spark: SparkSession, data_dir: str) -> list[Upload]:
    """List the submissions that have both a file and a target table name, regardless of mode."""
    locations = get_upload_locations(spark, data_dir)
    return [
        Upload(upload_id, layout, table_name, locations[layout, upload_id])
        for upload_id, _, table_name in submissions(spark, data_dir)
        for layout in LAYOUTS
        if table_name and (layout, upload_id) in locations
    ]


def get_output_warehouse(
    spark: SparkSession, output_dir: str | None = None, database: str | None = None
) -> Warehouse:
    return Warehouse(spark, output_dir or scratch_path(spark, "warehouse"), database)
