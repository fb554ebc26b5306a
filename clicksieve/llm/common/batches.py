"""Apply NumPy and Arrow functions to a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve.sources.shipping import ship_library

ColumnBatch = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays are many times larger than the input text. This slice size keeps them close to the CPU cache size.
SLICE_BYTES = 2**20

# Both the JVM and Python retain buffers sized for the largest batch seen. Spark's default of 64 MB costs several
# hundred MB of off-heap memory per core, with no benefit since batches are sliced anyway.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit the Arrow batch size unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def derive_columns(
    df: DataFrame, column: str, func: Callable[[pa.Array], ColumnBatch], schema: str
) -> DataFrame:
    """Replace ``column`` with the columns in ``schema``, computed by applying ``func`` to slices of its values."""
    passthrough_fields = [field for field in df.schema if field.name != column]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in slice_batches(batches):
            yield [
                *(batch[field.name] for field in passthrough_fields),
                *func(batch[column]),
            ]

    return map_batches(
        df,
        process_batches,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``. An oversized row is yielded intact as its own batch."""
    for batch in batches:
        if batch.nbytes <= max_bytes or batch.num_rows == 1:
            yield batch
        else:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate numeric batches into chunks of about ``target_rows`` rows, yielding one NumPy array per column."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield _to_numpy(pending)
            pending, row_count = [], 0
    if pending:
        yield _to_numpy(pending)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the position of every element in the given ranges."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(lengths) + lengths)[range_indices],
    )


def _to_numpy(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
