"""Tests for time and click-count features, covering both broadcast joins and the shuffle joins used for large logs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from clicksieve.functions.calendar import time_fields
from clicksieve.operators.counts import wrap_counts
from clicksieve.operators.features import with_model_features
from clicksieve.operators.lookup import BROADCAST_CELLS_SETTING, FREQUENCY, LookupTable
from clicksieve.plans import features
from clicksieve.session import create_small_df
from tests.helpers import count_rows, get_physical_plan
from tests.odd_tables import DST_GAP_TIME


@pytest.mark.parametrize(
    ("time", "expected"),
    [
        (datetime(2024, 2, 26), (0, 57, 26, 0, 0, 0)),
        (DST_GAP_TIME, (6, 70, 10, 2, 30, 0)),
        (datetime(2024, 12, 31, 23, 59, 59, 999_999), (1, 366, 31, 23, 59, 59)),
    ],
)
def test_time_fields(spark, time, expected):
    fields = time_fields(["dow", "doy", "day", "hour", "minute", "second"])
    assert count_rows(
        create_small_df(spark, [(time,)], "click_time timestamp_ntz").select(
            *fields.values()
        )
    ) == {expected: 1}


def test_count_wraparound_is_opt_in(spark):
    clicks_df = spark.range(70_000).selectExpr(
        "id AS ip",
        "1L AS app",
        "id div 65536 AS device",
        "id % 2 AS os",
        "timestamp_ntz'2024-03-01' AS click_time",
    )
    features_df = with_model_features(clicks_df).filter("ip = 0")
    count_cols = ["ip_clicks", "app_clicks", "device_clicks", "os_clicks"]
    assert count_rows(features_df.select(*count_cols)) == {
        (1, 70_000, 65_536, 35_000): 1
    }
    assert count_rows(
        wrap_counts(features_df).select(*count_cols, "wrapped_counts")
    ) == {(1, 4_464, 0, 35_000, 3): 1}


@pytest.mark.parametrize(
    ("task_cells", "join"), [(1_000_000, "ShuffledHashJoin"), (1_000, "SortMergeJoin")]
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, configure, monkeypatch, task_cells, join
):
    monkeypatch.setattr("clicksieve.operators.lookup.HASH_JOIN_CELLS", task_cells)
    configure(BROADCAST_CELLS_SETTING, "0")
    configure("spark.sql.adaptive.enabled", "false")
    clicks_df = spark.range(0, 60_000, 1, 48).selectExpr(
        "if(id % 3 = 0, -7L, id) AS ip"
    )
    counts_df = clicks_df.groupBy("ip").agg(
        count("*").alias(FREQUENCY), count("*").alias("clicks")
    )
    joined_df = LookupTable.store(counts_df, ["ip"]).attach(clicks_df)
    assert join in get_physical_plan(joined_df)
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.sum("clicks"))
        .collect()
    )
    assert sum(partition[2] for partition in partition_stats) == 20_000**2 + 40_000
    assert max(partition.rows for partition in partition_stats) < 12_000


def test_small_count_tables_are_joined_without_shuffling_clicks(spark, data_dir):
    plan = get_physical_plan(features.train_features(spark, data_dir))
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
    assert "attributed_time" not in plan and "PushedFilters: [IsNotNull(ip)" in plan
