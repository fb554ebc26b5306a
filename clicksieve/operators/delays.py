"""Click-to-download delay statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct, when

from clicksieve.functions.numbers import sum_if
from clicksieve.operators.running_totals import magnitude_bucket, with_running_totals
from clicksieve.schema import LABEL, OPTIONAL_FIELD
from clicksieve.sources.scratch import materialize

PERCENTILES = (10, 50, 90, 99)


def compute_download_delays(
    clicks: DataFrame, by: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute download counts and delay percentiles per ``by`` value, plus a grand total row where ``by`` is null.

    A download is ``untimed`` if it has no timestamp, ``early`` if it precedes the click, and ``timed`` otherwise.
    ``delay_p<n>`` is the exact nearest-rank n-th percentile of the ``timed`` delays, in seconds. It is computed
    from running totals over a histogram, which avoids sorting a whole group in a single task.
    """
    delay = when(
        col(LABEL) == 1,
        _to_microseconds(OPTIONAL_FIELD) - _to_microseconds("click_time"),
    ).alias("delay")
    histogram = materialize(
        clicks.groupBy(by, LABEL, delay).agg(count("*").alias("rows"))
    )

    delay, row_count = col("delay"), col("rows")
    conditions = {
        "clicks": lit(True),
        "downloads": col(LABEL) == 1,
        "untimed": (col(LABEL) == 1) & delay.isNull(),
        "early": delay < 0,
        "timed": delay >= 0,
    }
    agg_exprs = [
        sum_if(condition, row_count).alias(name)
        for name, condition in conditions.items()
    ]
    totals = (
        histogram.groupBy(by)
        .agg(*agg_exprs)
        .unionByName(histogram.agg(*agg_exprs), allowMissingColumns=True)
    )

    # Wrap the join key in a struct so that the grand total's null key still matches.
    group_key = struct(by).alias("group")
    timed_df = (
        histogram.filter(delay >= 0)
        .withColumn(by, explode(array(by, lit(None))))
        .select(group_key, delay, row_count)
    )
    cumulative_df = with_running_totals(
        timed_df, ["rows"], magnitude_bucket(delay), [delay], ["group"]
    )

    def percentile_expr(percentile: int) -> Column:
        reaches_percentile = 100 * col("running_rows") >= percentile * col("total_rows")
        return (F.min(when(reaches_percentile, delay)) / 1e6).alias(
            f"delay_p{percentile}"
        )

    percentiles_df = cumulative_df.groupBy("group").agg(
        *map(percentile_expr, percentiles)
    )
    return (
        totals.select("*", group_key)
        .join(percentiles_df, "group", "left")
        .drop("group")
    )


def _to_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch microseconds, ignoring time zones so that DST does not affect differences."""
    seconds = (col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(20, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")
