"""Skew-tolerant joins of per-key results back to rows, where one hot key may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from clicksieve.llm.common.columns import CONTENT_KEY_COLUMNS, content_key
from clicksieve.operators.copies import expand_duplicates
from clicksieve.operators.lookup import FREQUENCY, LookupTable
from clicksieve.schema import COPIES


def attach(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a materialized numeric lookup table that has one row per integer join key.

    The lookup table is counted, and broadcast if it is small. Key frequencies in ``df`` are computed only when it
    is too large to broadcast, so that hot keys can be salted.
    """
    frequencies = df.groupBy(*keys).agg(count("*").alias(FREQUENCY))
    return LookupTable(
        lookup_df.join(frequencies, list(keys), "left"), tuple(keys), lookup_df.count()
    ).attach(df)


def resample_documents(
    documents: DataFrame,
    key_columns: Sequence[str],
    document_keys: DataFrame,
    target_counts: DataFrame,
) -> DataFrame:
    """Repeat or drop documents to match their target counts, preserving all columns.

    Documents are identified by the ``content_key`` of ``key_columns``. ``document_keys`` holds that key once per row
    of ``documents``, and ``target_counts`` holds it with ``copies``, which are summed per key. The lookup table omits
    unique documents that need exactly one copy. When rows share a key, an arbitrary one represents them all.
    """
    count_entries = document_keys.select(
        *CONTENT_KEY_COLUMNS, lit(1).alias(FREQUENCY), lit(0).alias(COPIES)
    ).union(target_counts.select(*CONTENT_KEY_COLUMNS, lit(0), COPIES))
    totals = count_entries.groupBy(*CONTENT_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in (FREQUENCY, COPIES))
    )
    changes = totals.withColumn("repeated", col(FREQUENCY) > 1).filter(
        f"repeated OR {COPIES} != 1"
    )
    lookup = LookupTable.store(changes, CONTENT_KEY_COLUMNS)
    joined_df = lookup.attach(
        documents.select(*content_key(*key_columns), struct("*").alias("document"))
    )
    explode_copies = explode(array_repeat(lit(0), coalesce(COPIES, lit(1)).cast("int")))
    result = (
        joined_df.filter("repeated IS NOT TRUE")
        .select("document", explode_copies)
        .select("document.*")
    )
    if lookup.table.filter(f"repeated AND {COPIES} > 0").isEmpty():
        return result
    deduplicated_df = joined_df.filter(f"repeated AND {COPIES} > 0").dropDuplicates(
        list(CONTENT_KEY_COLUMNS)
    )
    return result.union(
        expand_duplicates(deduplicated_df, by=CONTENT_KEY_COLUMNS).select("document.*")
    )
