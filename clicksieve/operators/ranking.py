"""Top-N selection for large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

MAX_FINALISTS = 20_000_000


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the exact top ``count`` rows, sorted by ``order_by``.

    Each partition sends its local top rows to a single final task. Capping the partition count bounds that task's input.
    """
    max_partitions = max(1, MAX_FINALISTS // max(count, 1))
    return df.coalesce(max_partitions).orderBy(*order_by).limit(count)
