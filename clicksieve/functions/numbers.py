"""Ratios, conditional sums and deterministic pseudo-random numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

RANDOM_BITS_RANGE = 2**63


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null where ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0))


def sql_double(value: float) -> str:
    """Format a number as a SQL double expression that round-trips exactly."""
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def seeded_random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the seed, salt and key columns to a uniform integer in ``[0, RANDOM_BITS_RANGE)``.

    Unlike ``rand``, the result does not depend on partitioning or recomputation, so a retried task produces
    the same values as the failed attempt. Different salts give independent values.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 1)


def seeded_random_index(
    seed: int, salt: str, size: int, *key_cols: Column | str
) -> Column:
    """Return a deterministic uniform integer in ``[0, size)``."""
    return seeded_random_bits(seed, salt, *key_cols) % size


def seeded_random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform double in ``[0, 1)``."""
    return shiftright(seeded_random_bits(seed, salt, *key_cols), 10) / float(2**53)
