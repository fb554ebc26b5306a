"""Distributed running totals that avoid sorting all rows in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum

_BUCKETS_PER_UNIT = 1024


def magnitude_bucket(
    value: Column, buckets_per_unit: int = _BUCKETS_PER_UNIT
) -> Column:
    """Map ``value`` to a non-decreasing log-scale bucket ID. Buckets are narrow near zero and number under 100,000."""
    double_value = value.cast("double")
    return floor(
        signum(double_value)
        * log1p(F.abs(double_value))
        * min(buckets_per_unit, _BUCKETS_PER_UNIT)
    )


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive ``running_<col>`` and a ``total_<col>`` for each of ``sum_cols``, per ``by`` group.

    Rows are ordered by ``bucket`` and then by ``order_by``. Each bucket is summed independently, and only the bucket
    totals are shuffled to a single task. ``df`` is scanned twice, so materialize it if it is expensive to compute.
    """
    bucketed_df = df.withColumn("_band", bucket)
    bucket_window = Window.partitionBy(*by).orderBy("_band")
    total_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = bucketed_df.groupBy(*by, "_band").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = bucket_totals.select(
        *by,
        "_band",
        *(
            (F.sum(name).over(bucket_window) - col(name)).alias(f"running_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in sum_cols),
    )
    row_window = (
        Window.partitionBy(*by, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(row_window)
        for name in sum_cols
    }
    return (
        bucketed_df.join(offsets, [*by, "_band"])
        .withColumns(running_totals)
        .drop("_band")
    )
