"""Class balancing for click logs, where only about 1% of clicks lead to a download."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from clicksieve.functions.numbers import seeded_random_index
from clicksieve.operators.cleaning import negatives, positives
from clicksieve.operators.copies import (
    ROW_INDEX,
    collapse_duplicates,
    expand_duplicates,
    expand_with_row_index,
)
from clicksieve.operators.lookup import join_unique
from clicksieve.operators.tickets import (
    TICKET,
    sample_bernoulli,
    sample_exact,
    find_nth_random_key,
)
from clicksieve.schema import COPIES, LABEL
from clicksieve.sources.scratch import materialize

DRAW_NO = "draw_no"
DRAWS_PER_TASK = 10_000_000


class ClassBalanceError(ValueError):
    """Raised when the classes of a training set cannot be balanced."""


@dataclass(frozen=True)
class ClassCounts:
    positives: int
    negatives: int

    @classmethod
    def of(cls, clicks: DataFrame) -> ClassCounts:
        return cls(
            *clicks.agg(count_if(col(LABEL) == 1), count_if(col(LABEL) == 0)).first()
        )

    @property
    def total(self) -> int:
        return self.positives + self.negatives

    def require_rare_positives(self, min_positives: int = 1) -> None:
        if not min_positives <= self.positives <= self.negatives:
            raise ClassBalanceError(
                f"cannot balance {self}: positives must number at least {min_positives} and no more than negatives"
            )

    def __str__(self) -> str:
        return f"{self.positives} positives and {self.negatives} negatives"


@dataclass(frozen=True)
class LabelledRows:
    """A labelled DataFrame with precomputed class counts, so downstream steps need not recount."""

    rows: DataFrame
    counts: ClassCounts

    @classmethod
    def of(cls, clicks: DataFrame) -> LabelledRows:
        return cls(clicks, ClassCounts.of(clicks))


def build_downsample_filter(keyed_rows: LabelledRows) -> Column:
    """Build a filter that keeps all positives and an equal number of negatives with the lowest random keys."""
    counts = keyed_rows.counts
    counts.require_rare_positives()
    cutoff = find_nth_random_key(
        negatives(keyed_rows.rows), counts.positives, counts.negatives
    )
    return (col(LABEL) == 1) | (col(TICKET) <= cutoff)


def downsample(clicks: LabelledRows, seed: int) -> LabelledRows:
    """Keep all positives and sample exactly as many negatives, uniformly without replacement.

    Reuses the random key column (``TICKET``) if present, as it is in the training set of a split.
    """
    df, counts = clicks.rows, clicks.counts
    counts.require_rare_positives()
    if TICKET in df.columns:
        balanced_df = df.filter(build_downsample_filter(clicks))
    else:
        balanced_df = positives(df).unionByName(
            sample_exact(negatives(df), counts.positives, counts.negatives, seed)
        )
    return as_balanced_rows(balanced_df, counts.positives)


def upsample(clicks: LabelledRows, seed: int) -> LabelledRows:
    """Keep all negatives and sample exactly as many positives, independently with replacement."""
    counts = clicks.counts
    counts.require_rare_positives()
    columns = clicks.rows.columns
    distinct_positives = collapse_duplicates(positives(clicks.rows))
    sampled_df = expand_duplicates(
        sample_counts_with_replacement(
            distinct_positives, columns, counts.positives, counts.negatives, seed
        )
    )
    return as_balanced_rows(
        negatives(clicks.rows).unionByName(sampled_df.select(*columns)),
        counts.negatives,
    )


def downsample_bernoulli(clicks: LabelledRows, seed: int) -> DataFrame:
    """Keep all positives and Bernoulli-sample the negatives so the classes are balanced in expectation."""
    fraction = clicks.counts.positives / max(clicks.counts.negatives, 1)
    return positives(clicks.rows).unionByName(
        sample_bernoulli(negatives(clicks.rows), fraction, seed)
    )


def sample_with_replacement(
    counted: DataFrame, key: Sequence[str], population: int, draws: int, seed: int
) -> DataFrame:
    """Sample one row per ``draw_no`` uniformly from the ``population`` rows that ``counted`` expands to.

    ``counted`` must be unique on ``key``. Work is partitioned by draw to avoid skew when one row dominates the sample.
    """
    indices_df = _sample_row_indices(counted.sparkSession, population, draws, seed)
    return join_unique(
        indices_df, expand_with_row_index(counted, key), [ROW_INDEX], population
    ).drop(ROW_INDEX)


def sample_counts_with_replacement(
    counted: DataFrame, key: Sequence[str], population: int, draws: int, seed: int
) -> DataFrame:
    """Return the distinct rows of ``sample_with_replacement``, with the number of times each was drawn in ``copies``.

    Draws are aggregated before the join, so the join is no larger than the population.
    """
    index_counts_df = collapse_duplicates(
        _sample_row_indices(counted.sparkSession, population, draws, seed).select(
            ROW_INDEX
        )
    )
    sampled_df = join_unique(
        index_counts_df, expand_with_row_index(counted, key), [ROW_INDEX], population
    )
    return materialize(sampled_df.groupBy(*key).agg(F.sum(COPIES).alias(COPIES)))


def as_balanced_rows(df: DataFrame, class_size: int) -> LabelledRows:
    """Wrap a DataFrame known to have exactly ``class_size`` rows per class."""
    return LabelledRows(df, ClassCounts(class_size, class_size))


def _sample_row_indices(
    spark: SparkSession, population: int, draws: int, seed: int
) -> DataFrame:
    n_partitions = max(spark.sparkContext.defaultParallelism, draws // DRAWS_PER_TASK)
    draws_df = spark.range(draws, numPartitions=n_partitions).toDF(DRAW_NO)
    return draws_df.withColumn(
        ROW_INDEX, seeded_random_index(seed, "row", population, DRAW_NO)
    )
