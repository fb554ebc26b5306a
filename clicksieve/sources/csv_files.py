"""Read uploaded CSV files and export tables as CSV.

Each file is one upload, with the header on line 1. A file named ``upload_id=N.csv`` has upload ID N; any
other file gets its ID from a hash of its path. A large upload may arrive in chunks, with one file in each
``upload_id=N/first_line=K`` folder.

Uploads are read as text because Spark's CSV reader drops blank lines and repairs malformed ones, while the
quarantine table must record every invalid line verbatim, with its line number.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clicksieve.operators.lookup import can_broadcast
from clicksieve.operators.parsing import ParsedLines, line_verdicts, read_fields
from clicksieve.schema import LINE_NO, SOURCE_FILE, UPLOAD_ID, Layout
from clicksieve.sources.scratch import materialize

FIRST_LINE = "first_line"

# Spark's default format would truncate timestamps to milliseconds.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_UPLOAD_PATH_PATTERN = rf"/{UPLOAD_ID}=(-?\d+)(?:\.[^/]*|/{FIRST_LINE}=(\d+)/[^/]+)$"
_FILE_SPLIT_COLUMNS = [SOURCE_FILE, "_split_start"]
_FILE_SPLIT_KEY = ["_task_no", "_split_hash"]


def read_uploads(
    spark: SparkSession, location: str, layout: Layout, upload_id: int | None = None
) -> ParsedLines:
    """Parse a CSV file or a folder of CSV files. ``upload_id`` overrides the ID derived from the path."""
    return parse_scanned_lines(scan_files(spark.read, location), layout, upload_id)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw lines of a CSV file or folder with their line numbers, regardless of layout."""
    lines_df, _ = _add_line_numbers(scan_files(spark.read, location), kinds={})
    return lines_df.select(UPLOAD_ID, LINE_NO, "line")


def scan_files(
    reader: DataFrameReader | DataStreamReader, location: str | list[str]
) -> DataFrame:
    """Read the files at ``location`` as lines, each with its source file and split offset."""
    lines_df = (
        reader.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(location)
    )
    return lines_df.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias(SOURCE_FILE),
        col("_metadata.file_block_start").alias("_split_start"),
    )


def parse_scanned_lines(
    scanned_df: DataFrame, layout: Layout, upload_id: int | None = None
) -> ParsedLines:
    """Parse the result of ``scan_files``, or one micro-batch of it. The files are read only once."""
    lines_df, counts = _add_line_numbers(
        read_fields(scanned_df, layout), line_verdicts(), upload_id
    )
    return ParsedLines(lines_df, layout, counts)


def parse_upload_id(path: str) -> int | None:
    """Return the upload ID in a file path, or None if the path has none."""
    match = re.search(_UPLOAD_PATH_PATTERN, path)
    return int(match[1]) if match else None


def export_csv(df: DataFrame, location: str) -> None:
    """Write a DataFrame to a new folder as CSV files with headers."""
    df.write.options(header=True, timestampNTZFormat=EXPORT_TIME_FORMAT).csv(location)


def read_export(
    spark: SparkSession, location: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a CSV export with the schema of its table. Fails on any malformed line."""
    return spark.read.schema(schema).options(header=True, mode="FAILFAST").csv(location)


def read_export_lines(
    spark: SparkSession, location: str | list[str], schema: StructType
) -> DataFrame:
    """Like ``read_export``, but also return each row's raw line. For tables of numeric and timestamp columns."""
    lines_df = (
        spark.read.text(location)
        .toDF("line")
        .filter(col("line") != ",".join(schema.names))
    )
    values = from_csv("line", schema.toDDL(), {"mode": "FAILFAST"})
    return lines_df.select(values.alias("values"), "line").select("values.*", "line")


def _add_line_numbers(
    scanned_df: DataFrame, kinds: Mapping[str, Column], upload_id: int | None = None
) -> tuple[DataFrame, tuple[int, ...] | None]:
    """Add ``upload_id`` and ``line_no`` without sorting the lines or shuffling a whole file to one task.

    Each task assigns consecutive IDs to the lines it reads. A lookup table with one row per file split holds the
    offset from those IDs to the line numbers. If it is too large to broadcast, the join result is materialized
    so that the join runs only once.

    The same pass counts the non-header lines that match each condition in ``kinds``. It can exclude only the first
    line of a split, so the counts are None if a chunk's path gives a ``first_line`` below 1.
    """
    split_key = dict(
        zip(_FILE_SPLIT_KEY, (spark_partition_id(), xxhash64(*_FILE_SPLIT_COLUMNS)))
    )
    indexed_df = materialize(
        scanned_df.withColumns({**split_key, "_read_no": monotonically_increasing_id()})
    )
    splits_df = indexed_df.groupBy(*_FILE_SPLIT_KEY, *_FILE_SPLIT_COLUMNS).agg(
        count("*").alias("lines"),
        F.min("_read_no").alias("first_read_no"),
        *(count_if(condition).alias(kind) for kind, condition in kinds.items()),
        *(
            min_by(condition, "_read_no").alias(f"starts_{kind}")
            for kind, condition in kinds.items()
        ),
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy(SOURCE_FILE).orderBy("_split_start")
    ) - col("lines")
    first_line = coalesce(_extract_path_number(2), lit(1)) + preceding_lines
    id_col = coalesce(
        lit(upload_id),
        _extract_path_number(1),
        shiftrightunsigned(xxhash64(SOURCE_FILE), 1),
    )
    offset = (first_line - col("first_read_no")).alias("_shift")
    header_counts = {
        kind: ((first_line == 1) & col(f"starts_{kind}")).cast("int") for kind in kinds
    }
    data_counts = [(col(kind) - header_counts[kind]).alias(kind) for kind in kinds]
    stats_df = materialize(
        splits_df.select(
            *_FILE_SPLIT_KEY,
            id_col.alias(UPLOAD_ID),
            offset,
            first_line.alias(FIRST_LINE),
            *data_counts,
        )
    )
    n_splits, n_invalid, *totals = stats_df.agg(
        count("*"), count_if(col(FIRST_LINE) < 1), *map(F.sum, kinds)
    ).first()
    offsets_df = stats_df.select(*_FILE_SPLIT_KEY, UPLOAD_ID, "_shift")
    use_broadcast = can_broadcast(offsets_df, n_splits)
    joined_df = indexed_df.join(
        broadcast(offsets_df) if use_broadcast else offsets_df, _FILE_SPLIT_KEY
    )
    numbered_df = joined_df.withColumn(LINE_NO, col("_read_no") + col("_shift"))
    lines_df = numbered_df.drop(*_FILE_SPLIT_KEY, "_split_start", "_read_no", "_shift")
    counts = None if n_invalid else tuple(total or 0 for total in totals)
    return (lines_df if use_broadcast else materialize(lines_df)), counts


def _extract_path_number(group: int) -> Column:
    return regexp_extract(SOURCE_FILE, _UPLOAD_PATH_PATTERN, group).try_cast("bigint")
