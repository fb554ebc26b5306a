"""Click ingestion and export: parsing, quarantining, loading and exporting CSV files."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs.inventory import describe_tables
from clicksieve.jobs.loading import append_upload, load_uploads
from clicksieve.jobs.type_detection import load_with_detected_types
from clicksieve.operators.parsing import parse_lines, require_none_rejected
from clicksieve.operators.stacking import union_all
from clicksieve.plans.inputs import (
    list_named_uploads,
    get_output_warehouse,
    restore_uploaded_files,
)
from clicksieve.schema import LAYOUTS, SCORE_LAYOUT, SOURCE_FILE, TRAIN_LAYOUT, Layout
from clicksieve.session import create_small_df
from clicksieve.sources.csv_files import read_export_lines, read_uploads
from clicksieve.sources.datasets import read_archive, read_dataset


def parse_train_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the labelled CSV files by column position and write the valid rows to a typed table."""
    return _parse_files(spark, data_dir, TRAIN_LAYOUT, output_dir)


def parse_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the unlabelled CSV files by column position and write the valid rows to a typed table."""
    return _parse_files(spark, data_dir, SCORE_LAYOUT, output_dir)


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid uploaded lines with their rejection reason. If ``strict``, fail afterwards if any exist."""
    rejected = union_all(
        parse_lines(read_archive(spark, data_dir, layout), layout).rejected()
        for layout in LAYOUTS
    )
    quarantine = (
        get_output_warehouse(spark, output_dir)
        .table("rejected_lines")
        .replace(rejected.drop(SOURCE_FILE))
    )
    if strict:
        require_none_rejected(quarantine)
    return quarantine


def csv_load_detect_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each uploaded file into its own table using schema inference, and describe the inferred columns."""
    lines = union_all(read_archive(spark, data_dir, layout) for layout in LAYOUTS)
    return load_with_detected_types(lines, get_output_warehouse(spark, output_dir))


def upload_append_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each uploaded file to its user-specified target table, export that table, and report row counts."""
    return create_small_df(
        spark,
        load_uploads(
            get_output_warehouse(spark, output_dir), list_named_uploads(spark, data_dir)
        ),
        "upload_id long, layout string, table_name string, loaded_rows long, rejected_rows long, table_rows long",
    )


def warehouse_sql_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load every upload, register the tables in a SQL database, and return summary statistics for each table."""
    database = database or f"clicksieve_{crc32((output_dir or data_dir).encode()):08x}"
    warehouse = get_output_warehouse(spark, output_dir, database)
    uploads = list_named_uploads(spark, data_dir)
    load_uploads(warehouse, uploads, append_upload)
    return describe_tables(
        warehouse, {(upload.layout, upload.table_name) for upload in uploads}
    )


def table_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled clicks as CSV, and return each exported line with the values parsed back from it."""
    export = get_output_warehouse(spark, output_dir).export(
        TRAIN_LAYOUT, "train_clicks"
    )
    export.replace(read_dataset(spark, data_dir, "train_clicks"))
    return read_export_lines(spark, export.folders(), TRAIN_LAYOUT.schema)


def _parse_files(
    spark: SparkSession, data_dir: str, layout: Layout, output_dir: str | None
) -> DataFrame:
    lines = read_uploads(
        spark, restore_uploaded_files(spark, data_dir, layout).location, layout
    )
    return (
        get_output_warehouse(spark, output_dir)
        .table(f"parsed_{layout.name}_clicks")
        .replace(lines.good())
    )
