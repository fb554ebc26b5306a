"""Input datasets in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.schema import LINE_NO, SCORE_LAYOUT, TRAIN_LAYOUT, UPLOAD_ID, Layout

_LINES_SCHEMA = f"{UPLOAD_ID} bigint, {LINE_NO} bigint, line string"

SCHEMAS = {
    "train_clicks": TRAIN_LAYOUT.schema,
    "train_sample": TRAIN_LAYOUT.schema,
    "score_clicks": SCORE_LAYOUT.schema.add(UPLOAD_ID, "long"),
    "train_lines": _LINES_SCHEMA,
    "score_lines": _LINES_SCHEMA,
    "uploads": f"{UPLOAD_ID} bigint, mode string, file_path string, table_name string, submitted_at timestamp_ntz",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def dataset_glob(data_dir: str, name: str) -> str:
    """Return a glob for a dataset. Streaming sources need one because they reject a plain path to a single file."""
    return f"{data_dir}/{{{name}}}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_archive(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the archived uploads for a layout, with one row per line."""
    return read_dataset(spark, data_dir, f"{layout.name}_lines")


def serving_model_path(data_dir: str) -> str:
    """Return the path of the forest model used for serving."""
    return dataset_path(data_dir, "saved_forest")
