"""Load CSV files with unknown schemas, taking column names from the header and inferring types from the whole file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from clicksieve.functions.fields import (
    is_blank,
    read_number,
    read_time,
    split_fields,
    strip_field,
)
from clicksieve.operators.lookup import join_unique
from clicksieve.schema import LINE_NO, UPLOAD_ID
from clicksieve.session import map_concurrently, run_concurrently
from clicksieve.sources.scratch import materialize, materialize_partitions
from clicksieve.sources.warehouse import Warehouse

MALFORMED_LINES_TABLE = "misshapen_lines"


def upload_table_name(upload_id: int) -> str:
    return f"upload_{upload_id}"


def load_with_detected_types(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one typed table per file and return column metadata, with one row per file and column.

    Lines whose field count differs from the header's are written to the ``misshapen_lines`` table.
    """
    spark = lines.sparkSession
    fields = split_fields(col("line"))
    headers = materialize(lines.filter(col(LINE_NO) == 1))
    field_counts = headers.select(UPLOAD_ID, size(fields).alias("width"))
    data_lines = lines.filter((col(LINE_NO) > 1) & ~is_blank(col("line")))
    data_lines = join_unique(data_lines, field_counts, [UPLOAD_ID], headers.count())
    is_valid = size(fields) == col("width")
    valid_lines = data_lines.filter(is_valid).select(UPLOAD_ID, "line")

    column_metadata, lines_by_file, _ = run_concurrently(
        spark,
        lambda: materialize(_describe_columns(headers, valid_lines)),
        lambda: materialize_partitions(valid_lines, UPLOAD_ID),
        lambda: warehouse.table(MALFORMED_LINES_TABLE).replace(
            data_lines.filter(~is_valid).drop("width")
        ),
    )
    columns_by_file = defaultdict(list)
    for column in sorted(column_metadata.collect()):
        columns_by_file[column[UPLOAD_ID]].append(column)

    def write_table(upload_id: int) -> None:
        file_lines = lines_by_file.get(upload_id, valid_lines.limit(0))
        warehouse.table(upload_table_name(upload_id)).replace(
            _cast_to_detected_types(file_lines, columns_by_file[upload_id])
        )

    map_concurrently(spark, write_table, columns_by_file)
    return column_metadata


def _describe_columns(headers: DataFrame, valid_lines: DataFrame) -> DataFrame:
    field = col("field")
    column_stats = (
        _explode_fields(valid_lines)
        .groupBy(UPLOAD_ID, "column_no")
        .agg(
            count("*").alias("loaded_rows"),
            count_if(field == "").alias("empty_fields"),
            count(read_number(field)).alias("numbers"),
            count(read_time(field)).alias("times"),
        )
    )
    non_empty_count = col("loaded_rows") - col("empty_fields")
    detected_type = (
        when(non_empty_count == 0, "string")
        .when(col("numbers") == non_empty_count, "bigint")
        .when(col("times") == non_empty_count, "timestamp_ntz")
        .otherwise("string")
    )
    header_stats = (
        _explode_fields(headers)
        .join(column_stats, [UPLOAD_ID, "column_no"], "left")
        .fillna(0)
    )
    column_metadata = header_stats.withColumns(
        {"column_name": field, "detected_type": detected_type}
    )
    return column_metadata.select(
        UPLOAD_ID,
        "column_no",
        "column_name",
        "detected_type",
        "loaded_rows",
        "empty_fields",
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    fields = lines.select(
        UPLOAD_ID, posexplode(split_fields(col("line"))).alias("position", "field")
    )
    return fields.select(
        UPLOAD_ID,
        (col("position") + 1).alias("column_no"),
        strip_field(col("field")).alias("field"),
    )


def _cast_to_detected_types(lines: DataFrame, columns: Sequence[Row]) -> DataFrame:
    def cast_field(column: Row) -> Column:
        field = strip_field(col("fields")[column.column_no - 1])
        return (
            nullif(field, lit(""))
            if column.detected_type == "string"
            else field.try_cast(column.detected_type)
        )

    typed_df = lines.select(split_fields(col("line")).alias("fields")).select(
        *map(cast_field, columns)
    )
    return typed_df.toDF(
        *_deduplicate_column_names([column.column_name for column in columns])
    )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, appending the position to any empty name or case-insensitive duplicate."""
    names = {}
    for column_no, name in enumerate(header, start=1):
        while not name or name.lower() in names:
            name = f"{name or 'column'}_{column_no}"
        names[name.lower()] = name
    return list(names.values())
