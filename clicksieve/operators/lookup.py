"""Skew-aware joins of per-key lookup tables to clicks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, when

from clicksieve.sources.scratch import materialize_narrow

FREQUENCY = "_frequency"

BROADCAST_CELLS_SETTING = "spark.clicksieve.broadcastCells"
DEFAULT_BROADCAST_CELLS = 5_000_000

# Maximum cells (rows x columns) a task holds in memory for a hash join, about 60 MB.
HASH_JOIN_CELLS = 2_000_000

# A key is hot if its row count exceeds a tenth of the average rows per task.
HOT_KEYS_PER_TASK = 10
MAX_HOT_KEYS = 1_000_000


def join_unique(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], table_rows: int
) -> DataFrame:
    """Left-join a numeric table that has ``table_rows`` rows, one per key, broadcasting it only if it is small."""
    right_df = (
        broadcast(table)
        if can_broadcast(table, table_rows)
        else _with_shuffle_join_hint(table, keys, table_rows)
    )
    return rows.join(right_df, list(keys), "left")


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of at most ``size`` rows, one per integer key, with the key's values and click count."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def store(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        materialized_df = materialize_narrow(table)
        return cls(materialized_df, tuple(keys), materialized_df.count())

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup values to ``rows``."""
        values_df = self.table.drop(FREQUENCY)
        if can_broadcast(values_df, self.size):
            return rows.join(broadcast(values_df), list(self.keys), "left")
        return self._attach_by_shuffle(rows)

    def _attach_by_shuffle(self, rows: DataFrame) -> DataFrame:
        """Join with a salted shuffle to avoid skewed partitions.

        Hot keys get their values from a broadcast join. Their rows are salted with the partition ID for the shuffle,
        which spreads even duplicate rows and, unlike a random salt, is deterministic across task retries.
        """
        value_cols = [
            name for name in self.table.columns if name not in (*self.keys, FREQUENCY)
        ]
        hot_df = self._hot_entries.select(*self.keys, struct(*value_cols).alias("_hot"))
        cold_df = self.table.select(
            col(self.keys[0]).alias("_salted"),
            *self.keys[1:],
            *(col(name).alias(f"_{name}") for name in value_cols),
        )
        join_keys = ["_salted", *self.keys[1:]]
        is_hot = col("_hot").isNotNull()
        salted_key = when(is_hot, spark_partition_id()).otherwise(col(self.keys[0]))
        joined_df = (
            rows.join(broadcast(hot_df), list(self.keys), "left")
            .withColumn("_salted", salted_key)
            .join(
                _with_shuffle_join_hint(cold_df, join_keys, self.size),
                join_keys,
                "left",
            )
        )
        value_exprs = [
            when(is_hot, col(f"_hot.{name}")).otherwise(col(f"_{name}")).alias(name)
            for name in value_cols
        ]
        return joined_df.select(*rows.columns, *value_exprs)

    @cached_property
    def _hot_entries(self) -> DataFrame:
        """Entries whose key accounts for more than 1/K of all clicks, which guarantees fewer than K entries."""
        hot_key_limit = min(
            HOT_KEYS_PER_TASK * get_shuffle_partitions(self.table), MAX_HOT_KEYS
        )
        total_clicks = self.table.agg(F.sum(FREQUENCY)).first()[0] or 0
        return self.table.filter(col(FREQUENCY) > total_clicks // hot_key_limit)


def _with_shuffle_join_hint(
    table: DataFrame, keys: Sequence[str], table_rows: int
) -> DataFrame:
    """Hint a shuffle hash join (no sort) if partitions are small, otherwise a sort-merge join, which can spill."""
    num_partitions = get_shuffle_partitions(table)
    if table_rows * len(table.columns) > num_partitions * HASH_JOIN_CELLS:
        return table.hint("merge")
    return table.repartition(num_partitions, *keys).hint("shuffle_hash")


def can_broadcast(table: DataFrame, table_rows: int) -> bool:
    """Return whether a numeric table with ``table_rows`` rows is within the broadcast threshold."""
    max_cells = int(
        table.sparkSession.conf.get(
            BROADCAST_CELLS_SETTING, str(DEFAULT_BROADCAST_CELLS)
        )
    )
    return table_rows * len(table.columns) <= max_cells


def get_shuffle_partitions(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
