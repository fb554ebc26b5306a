"""Exact, repeatable random draws without a global sort.

Every row gets a random ticket. Drawing n rows then means finding the n-th lowest ticket, after which the
draw is a plain filter that every task can apply on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from clicksieve.functions.numbers import RANDOM_BITS_RANGE, seeded_random_bits
from clicksieve.operators.copies import COPY_NO, collapse_duplicates, expand_duplicates
from clicksieve.sources.scratch import materialize

TICKET = "ticket"
HIGHEST_TICKET = RANDOM_BITS_RANGE - 1

SEARCH_SLICES = 16_384
SHORTLIST_DEVIATIONS = 6


def assign_random_keys(
    rows: DataFrame, seed: int, identity: Sequence[str] = (), as_counts: bool = False
) -> DataFrame:
    """Add a ``ticket`` to every row. The same bag of rows and seed always gives the same tickets.

    Rows that have unique ``identity`` columns need no shuffle. Otherwise identical rows are numbered first,
    so that they are drawn separately, and the result is stored for the passes that follow.

    With ``as_counts``, only the distinct rows and their numbers of copies are stored, and every pass deals the same
    tickets anew. That is cheaper for narrow rows, of which a long log holds many copies.
    """
    if identity:
        return rows.withColumn(TICKET, seeded_random_bits(seed, TICKET, *identity))
    if as_counts:
        # Generated, so that the optimiser does not copy the hash into every filter that uses the ticket.
        ticket = explode(array(_random_key_expr(rows.columns, seed)))
        return expand_duplicates(materialize(collapse_duplicates(rows))).select(
            *rows.columns, ticket.alias(TICKET)
        )
    return materialize(_with_random_keys(rows, seed))


def sample_exact(
    rows: DataFrame,
    n: int,
    total: int,
    seed: int,
    deviations: float = SHORTLIST_DEVIATIONS,
) -> DataFrame:
    """Exactly ``n`` of the ``total`` rows, drawn uniformly without replacement.

    Only a shortlist is stored, a few standard ``deviations`` longer than ``n``. Should it fall short, all rows are.
    """
    ticketed = _with_random_keys(rows, seed)
    high = min(
        int((n + deviations * math.sqrt(n)) / total * RANDOM_BITS_RANGE), HIGHEST_TICKET
    )
    shortlist = materialize(ticketed.filter(col(TICKET) <= high))
    size = shortlist.count()
    if size < n:
        shortlist = materialize(ticketed)
        size = total
        high = HIGHEST_TICKET
    return shortlist.filter(
        col(TICKET) <= find_nth_random_key(shortlist, n, size, high)
    ).drop(TICKET)


def sample_bernoulli(rows: DataFrame, chance: float, seed: int) -> DataFrame:
    """Each row with the given chance, identical ones separately. This takes one shuffle and no search."""
    highest = min(int(chance * RANDOM_BITS_RANGE) - 1, HIGHEST_TICKET)
    return _with_random_keys(rows, seed).filter(col(TICKET) <= highest).drop(TICKET)


def find_nth_random_key(
    ticketed: DataFrame,
    n: int,
    total: int,
    high: int = HIGHEST_TICKET,
    slices: int = SEARCH_SLICES,
) -> int:
    """A value that exactly ``n`` of the ``total`` tickets, which go up to ``high``, are at or below.

    Each pass counts the tickets in a fixed number of slices and goes on within the slice that holds the
    answer. One pass is enough for millions of rows, and two for a trillion.
    """
    if n <= 0:
        return -1
    low = 0
    while n < total:
        if low == high:
            raise RuntimeError(
                "two rows drew the same ticket right at the cut; draw again with another seed"
            )
        for piece in _compute_key_histogram(ticketed, low, high, n, total, slices):
            if n <= piece.size:
                break
            n -= piece.size
        low = piece.lowest
        high = piece.highest
        total = piece.size
    return high


def _with_random_keys(rows: DataFrame, seed: int) -> DataFrame:
    return expand_duplicates(collapse_duplicates(rows)).select(
        *rows.columns, _random_key_expr(rows.columns, seed).alias(TICKET)
    )


def _random_key_expr(columns: Sequence[str], seed: int) -> Column:
    # A hash skips nulls, so without this mask (null, 7) and (7, null) would share a ticket.
    null_mask = expr(
        " + ".join(
            f"if(`{name}` IS NULL, {2**bit}, 0)" for bit, name in enumerate(columns)
        )
    )
    return seeded_random_bits(seed, TICKET, null_mask, *columns, COPY_NO)


def _compute_key_histogram(
    ticketed: DataFrame, low: int, high: int, n: int, total: int, slices: int
) -> list[Row]:
    """The size and extremes of each slice, in ticket order.

    Tickets are uniform, so the slices cover only a few standard deviations around the place where the n-th
    is expected. Two more take everything below and above, which keeps the search right if it lies there.
    """
    span = high - low + 1
    share = n / total
    margin = 4 * math.sqrt(share * (1 - share) / total)
    start = low + int(span * max(share - margin, 0))
    width = max(1, int(span * min(2 * margin, 1)) // slices)
    slice_no = expr(
        f"if({TICKET} < {start}L, -1, least(({TICKET} - {start}L) div {width}L, {slices}))"
    )
    counted = (
        ticketed.filter(col(TICKET).between(low, high))
        .groupBy(slice_no.alias("slice_no"))
        .agg(
            count("*").alias("size"),
            F.min(TICKET).alias("lowest"),
            F.max(TICKET).alias("highest"),
        )
    )
    return sorted(counted.collect())
