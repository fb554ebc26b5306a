"""Approximate aggregations using sketches, whose size depends on the error bound rather than key cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    spark_partition_id,
    xxhash64,
)

from clicksieve.functions.calendar import click_date
from clicksieve.functions.numbers import seeded_random_index
from clicksieve.operators.lookup import FREQUENCY, LookupTable
from clicksieve.sources.scratch import materialize

COUNT_MIN_DEPTH = 3
COUNT_MIN_FAILURE_PROBABILITY = 0.001

# 2^14 registers give a standard error of about 0.8%.
HLL_REGISTER_BITS = 14

SKETCH_SHARDS = 64


def with_estimated_counts(
    clicks: DataFrame, key_sets: Mapping[str, tuple[str, ...]], error: float
) -> DataFrame:
    """Add count features estimated with count-min sketches (Cormode and Muthukrishnan, 2005).

    Counts are never underestimated. For about 99.9% of keys, the overestimate is at most ``error`` times the
    number of clicks. The estimate for a composite key never exceeds the estimate for a subset of its columns.
    """
    if not 0 < error < 1:
        raise ValueError(f"error must lie between 0 and 1, not {error}")
    width = math.ceil(COUNT_MIN_FAILURE_PROBABILITY ** (-1 / COUNT_MIN_DEPTH) / error)
    keys_by_level = [keys for keys in key_sets.values() for _ in range(COUNT_MIN_DEPTH)]
    counter_indices = [
        seeded_random_index(i, "counter", width, *keys)
        for i, keys in enumerate(keys_by_level)
    ]

    hashed_df = clicks.select(
        posexplode(array(*counter_indices)).alias("level", "_counter")
    )
    sketch = materialize(
        hashed_df.groupBy("level", "_counter").agg(count("*").alias(FREQUENCY))
    )
    joined_df = clicks
    for i, counter_index in enumerate(counter_indices):
        level_df = sketch.filter(col("level") == i).select(
            "_counter", FREQUENCY, col(FREQUENCY).alias(f"_hits_{i}")
        )
        joined_df = LookupTable(level_df, ("_counter",), size=width).attach(
            joined_df.withColumn("_counter", counter_index)
        )
    estimates = [
        least(
            *(
                f"_hits_{i}"
                for i, level_keys in enumerate(keys_by_level)
                if set(level_keys) <= set(keys)
            )
        ).alias(name)
        for name, keys in key_sets.items()
    ]
    return joined_df.select(*clicks.columns, *estimates)


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values that make up at least ``share`` of a column, with estimated ``clicks`` and exact ``total_clicks``.

    A single pass with frequent-items sketches estimates each frequency to within a quarter of ``share``. Every
    value at or above ``share`` is therefore reported, and none below half of it.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    # Pre-aggregate by shard so that no single task receives a sketch from every input partition.
    shard_sketches = (
        df.filter(col(column).isNotNull())
        .groupBy((spark_partition_id() % SKETCH_SHARDS).alias("shard"))
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("clicks"),
        )
    )
    # Group by a constant: a global aggregate would also create sketches for empty partitions, which Spark cannot merge.
    merged_sketch = shard_sketches.groupBy(lit("all").alias("shard")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("clicks").alias("total_clicks"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (`{column}`, clicks)",
        "total_clicks",
    )
    return estimates.filter(col("clicks") >= 0.75 * share * col("total_clicks"))


def estimate_daily_cardinalities(
    clicks: DataFrame, key_sets: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Return exact ``clicks`` and HyperLogLog estimates of daily and cumulative distinct keys, per date and key set."""
    sketches = [
        hll_sketch_agg(xxhash64(*keys), HLL_REGISTER_BITS).alias(name)
        for name, keys in key_sets.items()
    ]
    daily_df = clicks.groupBy(click_date().alias("click_date")).agg(
        count("*").alias("clicks"), *sketches
    )
    cumulative_window = Window.partitionBy("key_set").orderBy("click_date")
    return daily_df.unpivot(
        ["click_date", "clicks"], list(key_sets), "key_set", "sketch"
    ).select(
        "click_date",
        "key_set",
        "clicks",
        hll_sketch_estimate("sketch").alias("day_keys"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_to_date"
        ),
    )
