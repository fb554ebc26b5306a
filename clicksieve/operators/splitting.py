"""Exact-size random train/test and k-fold splits of a click log."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from clicksieve.functions.numbers import seeded_random_bits
from clicksieve.operators.balancing import (
    LabelledRows,
    as_balanced_rows,
    build_downsample_filter,
)
from clicksieve.operators.tickets import TICKET, assign_random_keys, find_nth_random_key
from clicksieve.session import map_concurrently

ROLE = "role"
TRAIN, TEST, UNUSED = "train", "test", "unused"

TEST_FRACTION = 0.25


@dataclass(frozen=True)
class Split:
    """A dataset of ``total_rows`` rows tagged with a ``role``, of which ``test_rows`` are held out.

    The random keys are regenerated after the split so that they can be used for a second, independent sample.
    """

    rows: DataFrame
    total_rows: int
    test_rows: int

    @property
    def test(self) -> DataFrame:
        return self.with_role(TEST)

    @cached_property
    def training(self) -> LabelledRows:
        return LabelledRows.of(self.with_role(TRAIN))

    def with_role(self, role: str) -> DataFrame:
        return self.rows.filter(col(ROLE) == role)

    def downsampled(self) -> BalancedSplit:
        """Mark excess negatives in the training set as unused. The test set keeps its original class imbalance."""
        is_excess_negative = (col(ROLE) == TRAIN) & ~build_downsample_filter(
            self.training
        )
        downsampled_df = self.rows.withColumn(
            ROLE, when(is_excess_negative, UNUSED).otherwise(col(ROLE))
        )
        return BalancedSplit(
            downsampled_df,
            self.total_rows,
            self.test_rows,
            self.training.counts.positives,
        )


@dataclass(frozen=True)
class BalancedSplit(Split):
    """A split whose training set has ``class_size`` rows of each class."""

    class_size: int

    @cached_property
    def training(self) -> LabelledRows:
        return as_balanced_rows(self.with_role(TRAIN), self.class_size)


def train_test_split(
    clicks: DataFrame,
    seed: int,
    test_share: float = TEST_FRACTION,
    identity: Sequence[str] = (),
    as_counts: bool = False,
) -> Split:
    """Hold out exactly ``test_share`` of the rows, rounded up, using uniform sampling without stratification.

    ``as_counts`` materializes duplicate rows only once, which does not affect the split.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    keyed_df = assign_random_keys(clicks, seed, identity, as_counts)
    total_rows = keyed_df.count()
    test_rows = math.ceil(total_rows * Fraction(str(test_share)))
    is_test = col(TICKET) <= find_nth_random_key(keyed_df, test_rows, total_rows)
    return Split(_assign_split_roles(keyed_df, is_test, seed), total_rows, test_rows)


def k_fold_split(clicks: DataFrame, folds: int, seed: int) -> list[Split]:
    """Return one split per fold, holding out that fold. Fold sizes differ by at most one, with larger folds first."""
    keyed_df = assign_random_keys(clicks, seed)
    total_rows = keyed_df.count()
    fold_sizes = [
        total_rows // folds + (fold < total_rows % folds) for fold in range(folds)
    ]
    boundaries = map_concurrently(
        clicks.sparkSession,
        lambda fold: find_nth_random_key(keyed_df, sum(fold_sizes[:fold]), total_rows),
        range(folds + 1),
    )
    key = col(TICKET)
    return [
        Split(
            _assign_split_roles(
                keyed_df,
                (key > boundaries[fold]) & (key <= boundaries[fold + 1]),
                seed + fold,
            ),
            total_rows,
            size,
        )
        for fold, size in enumerate(fold_sizes)
    ]


def _assign_split_roles(keyed_df: DataFrame, is_test: Column, seed: int) -> DataFrame:
    role = when(is_test, TEST).otherwise(TRAIN)
    return keyed_df.withColumns(
        {ROLE: role, TICKET: seeded_random_bits(seed, "redraw", TICKET)}
    )
