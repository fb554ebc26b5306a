"""Collapse, expand and index duplicate rows.

Click logs contain duplicates and have no row ID. Counting and then numbering the duplicates of each row gives
every click a deterministic identity that is independent of row order and storage layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from clicksieve.operators.running_totals import with_running_totals
from clicksieve.schema import COPIES
from clicksieve.sources.scratch import materialize

COPY_NO = "copy_no"
ROW_INDEX = "row_index"

COPIES_PER_CHUNK = 10_000
INDEX_BUCKETS = 65_536


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def expand_duplicates(
    counts_df: DataFrame, copies_per_run: int = COPIES_PER_CHUNK, by: Sequence[str] = ()
) -> DataFrame:
    """Reverse ``collapse_duplicates``, numbering each row's duplicates with a 1-based ``copy_no``.

    To avoid skew, rows with many duplicates are split into chunks that are expanded in parallel. For very large
    counts, both the number and size of chunks grow. Chunks are hash-partitioned on ``by`` (default: all columns).
    """
    columns = [name for name in counts_df.columns if name != COPIES]
    copies, start = col(COPIES), col("_start")
    one = lit(1).cast("bigint")
    chunk_size = greatest(lit(copies_per_run), ceil(sqrt(copies)))
    single_chunk_df = counts_df.filter(copies <= copies_per_run).withColumn(
        "_start", one
    )
    multi_chunk_df = (
        counts_df.filter(copies > copies_per_run)
        .withColumn("_start", explode(sequence(one, copies, chunk_size)))
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism,
            *(by or columns),
            "_start",
        )
    )
    copy_no = explode(sequence(start, least(copies, start + chunk_size - 1)))
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *columns, copy_no.alias(COPY_NO)
    )


def expand_with_row_index(counts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Expand duplicates and assign a contiguous 0-based ``row_index``. The input must be unique on ``key_cols``."""
    bucket = pmod(xxhash64(*key_cols), lit(INDEX_BUCKETS))
    cumulative_df = with_running_totals(
        materialize(counts_df), [COPIES], bucket, key_cols
    ).drop(f"total_{COPIES}")
    indexed_df = expand_duplicates(materialize(cumulative_df)).withColumn(
        ROW_INDEX, col(f"running_{COPIES}") - col(COPY_NO)
    )
    return indexed_df.drop(f"running_{COPIES}", COPY_NO)
