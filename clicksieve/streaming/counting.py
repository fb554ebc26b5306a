"""Streaming click counts that never expire and accept arbitrarily late data.

The counts are persisted in a table rather than Spark's state store, because no watermark could ever evict them
and downstream consumers read them from the table anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from clicksieve.functions.calendar import time_fields
from clicksieve.operators.cleaning import filter_complete_clicks
from clicksieve.operators.counts import (
    COUNT_MERGE_RULE,
    COUNT_TABLE_SCHEMA,
    build_count_table,
)
from clicksieve.schema import IP_COUNT_KEYS, SCORE_LAYOUT, build_schema
from clicksieve.sources.tables import BatchId, MergeRule
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.base import MAX_BYTES_PER_BATCH, FileSourceStream

_IP_HOUR_KEYS = IP_COUNT_KEYS["ip_tcount"]
_SUM_HOURLY_COUNTS_RULE = MergeRule(
    _IP_HOUR_KEYS, {"ip_tcount": "sum(ip_tcount)", "clicks": "sum(clicks)"}
)


class ClickCountStream(FileSourceStream):
    """Maintains the seven click count aggregates in ``counts`` from incoming Parquet files of unlabelled clicks."""

    def __init__(self, warehouse: Warehouse, name: str = "live_counts"):
        super().__init__(warehouse, name)
        self.counts = warehouse.merged_table(name, COUNT_TABLE_SCHEMA, COUNT_MERGE_RULE)

    def result(self) -> DataFrame:
        return self.counts.read()

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return (
            reader.schema(SCORE_LAYOUT.schema)
            .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            .parquet(input_dir)
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self.counts.merge(build_count_table(filter_complete_clicks(df)), batch)


class AddressHourStream(FileSourceStream):
    """Maintains click counts per IP, day of month and hour in ``counts``, for burst detection.

    ``ip_tcount`` counts only clicks with a non-null channel, matching the feature of the same name.
    """

    def __init__(self, warehouse: Warehouse, name: str = "address_hours"):
        super().__init__(warehouse, name)
        self.counts = warehouse.merged_table(
            name,
            build_schema(*_IP_HOUR_KEYS, "ip_tcount", "clicks"),
            _SUM_HOURLY_COUNTS_RULE,
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        read_schema = build_schema("ip", "channel", "click_time")
        return (
            reader.schema(read_schema)
            .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
            .parquet(input_dir)
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        clicks_df = df.dropna(subset=["ip", "click_time"]).withColumns(
            time_fields(["day", "hour"])
        )
        increments_df = clicks_df.withColumns(
            {"ip_tcount": col("channel").isNotNull().cast("int"), "clicks": lit(1)}
        )
        self.counts.merge(_SUM_HOURLY_COUNTS_RULE(increments_df), batch)
