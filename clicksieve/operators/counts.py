"""Click counts per key, as feature columns or as a standalone count table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clicksieve.operators.lookup import FREQUENCY, LookupTable
from clicksieve.schema import COUNT_KEYS
from clicksieve.session import map_concurrently
from clicksieve.sources.tables import MergeRule

KeySets = Mapping[str, tuple[str, ...]]

COUNT_TABLE_KEY = ("feature", "key_a", "key_b")
COUNT_TABLE_SCHEMA = "feature string, key_a bigint, key_b bigint, clicks bigint"
COUNT_MERGE_RULE = MergeRule(COUNT_TABLE_KEY, {"clicks": "sum(clicks)"})


@dataclass(frozen=True)
class CountFeatures:
    """Count features for a batch of clicks, which can be joined to any subset of that batch.

    A count whose key is a subset of a longer key shares that key's lookup table: clicks per IP are stored with
    clicks per IP and app. Seven counts therefore need only three joins. Attach them after filtering to avoid
    joining unnecessary rows.
    """

    lookups: tuple[LookupTable, ...]

    @classmethod
    def within(
        cls,
        batch_df: DataFrame,
        key_sets: KeySets = COUNT_KEYS,
        by: Sequence[str] = (),
        counted: str = "*",
    ) -> CountFeatures:
        """Compute counts from the batch itself, separately for each ``by`` group.

        If ``counted`` names a column, only clicks where it is non-null are counted.
        """

        def aggregate_counts(
            join_keys: tuple[str, ...], features: KeySets
        ) -> DataFrame:
            totals_df = batch_df.groupBy(*by, *join_keys).agg(
                count("*").alias(FREQUENCY), count(counted).alias("_clicks")
            )
            # The windows sum pre-aggregated rows, such as one row per app for each IP.
            count_exprs = {
                name: (
                    col("_clicks")
                    if feature_keys == join_keys
                    else F.sum("_clicks").over(Window.partitionBy(*by, *feature_keys))
                )
                for name, feature_keys in features.items()
            }
            return totals_df.withColumns(count_exprs).drop("_clicks")

        return cls._build(batch_df, key_sets, by, aggregate_counts)

    @classmethod
    def from_table(
        cls, batch_df: DataFrame, counts_df: DataFrame, by: Sequence[str] = ()
    ) -> CountFeatures:
        """Look up the batch's keys in a precomputed table from ``build_count_table``. Unseen keys get a count of 0."""

        def join_counts(join_keys: tuple[str, ...], features: KeySets) -> DataFrame:
            lookup_df = batch_df.groupBy(*by, *join_keys).agg(
                count("*").alias(FREQUENCY)
            )
            for name, feature_keys in features.items():
                key_columns = [
                    col(table_key).alias(key)
                    for table_key, key in zip(COUNT_TABLE_KEY[1:], feature_keys)
                ]
                feature_counts_df = counts_df.filter(col("feature") == name).select(
                    *by, *key_columns, col("clicks").alias(name)
                )
                lookup_df = lookup_df.join(
                    feature_counts_df, [*by, *feature_keys], "left"
                )
            return lookup_df.fillna(0, list(features))

        return cls._build(batch_df, COUNT_KEYS, by, join_counts)

    @classmethod
    def _build(
        cls,
        batch_df: DataFrame,
        key_sets: KeySets,
        by: Sequence[str],
        make_table: Callable[[tuple[str, ...], KeySets], DataFrame],
    ) -> CountFeatures:
        features_by_key = _group_by_longest_key(key_sets)
        lookups = map_concurrently(
            batch_df.sparkSession,
            lambda keys: LookupTable.store(
                make_table(keys, features_by_key[keys]), (*keys, *by)
            ),
            features_by_key,
        )
        # Join the largest table first, so any shuffle it needs happens before other joins widen the rows.
        return cls(tuple(sorted(lookups, key=lambda lookup: -lookup.size)))

    def attach(self, clicks: DataFrame) -> DataFrame:
        for lookup in self.lookups:
            clicks = lookup.attach(clicks)
        return clicks

    def largest(self, name: str) -> int | None:
        """Return the maximum value of the given count feature in the batch."""
        table = next(
            lookup.table for lookup in self.lookups if name in lookup.table.columns
        )
        return table.agg(F.max(name)).first()[0]


def build_count_table(
    clicks: DataFrame,
    by: Sequence[str] = (),
    key_sets: KeySets = COUNT_KEYS,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Count clicks per feature and key in one pass: ``feature``, ``key_a``, ``key_b``, ``clicks`` and ``measures``.

    ``key_b`` is null for features with a single key column.
    """
    names = list(key_sets)
    # Encode feature names and missing keys as integers to keep the grouping keys fixed-width.
    key_pairs = [
        keys if len(keys) == 2 else (*keys, "0L") for keys in key_sets.values()
    ]
    stack_args = ", ".join(
        f"{i}, {key_a}, {key_b}" for i, (key_a, key_b) in enumerate(key_pairs)
    )
    stacked_df = clicks.selectExpr(
        "*", f"stack({len(names)}, {stack_args}) AS (feature, key_a, key_b)"
    )
    totals_df = stacked_df.groupBy(*by, *COUNT_TABLE_KEY).agg(
        count("*").alias("clicks"), *measures
    )
    has_two_keys = col("feature").isin(
        [i for i, name in enumerate(names) if len(key_sets[name]) == 2]
    )
    return totals_df.withColumns(
        {
            "feature": lit(names)[col("feature")],
            "key_b": when(has_two_keys, col("key_b")),
        }
    )


def wrap_counts(features_df: DataFrame, bits: int = 16) -> DataFrame:
    """Emulate unsigned integer overflow in the counts, for models that were trained on overflowed counts.

    The ``wrapped_counts`` column records how many of each row's counts overflowed.
    """
    modulus = 2**bits
    overflow_count = sum((col(name) >= modulus).cast("int") for name in COUNT_KEYS)
    return features_df.withColumns(
        {
            "wrapped_counts": overflow_count,
            **{name: col(name) % modulus for name in COUNT_KEYS},
        }
    )


def _group_by_longest_key(key_sets: KeySets) -> dict[tuple[str, ...], KeySets]:
    """Assign each feature to the first key that contains its key columns and is not a proper subset of another key."""
    maximal_keys = [
        keys
        for keys in key_sets.values()
        if not any(set(keys) < set(other) for other in key_sets.values())
    ]
    features_by_key = {keys: {} for keys in maximal_keys}
    for name, feature_keys in key_sets.items():
        features_by_key[
            next(keys for keys in maximal_keys if set(feature_keys) <= set(keys))
        ][name] = feature_keys
    return features_by_key
