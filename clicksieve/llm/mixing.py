"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among the per-document sampling rates that meet each source's target word count, those closest to 1 in relative
entropy are ``min(max_repeats, exp(tilt * size))``, with one tilt per source. The tilts minimise the convex dual, which
Newton's method solves for all sources at once. Longer documents therefore get rates further from 1 than short ones.

Neither sources nor documents are collected to the driver, so there is no limit on the number of either.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    regexp_count,
    spark_partition_id,
    try_divide,
    when,
)

from clicksieve.functions.numbers import seeded_random_fraction
from clicksieve.llm.common.columns import (
    CONTENT_KEY_COLUMNS,
    DOC_ID,
    SOURCE,
    TEXT,
    content_key,
)
from clicksieve.llm.common.joins import resample_documents, attach
from clicksieve.operators.copies import COPY_NO, collapse_duplicates, expand_duplicates
from clicksieve.operators.lookup import join_unique, get_shuffle_partitions
from clicksieve.operators.running_totals import magnitude_bucket, with_running_totals
from clicksieve.schema import COPIES
from clicksieve.sources.scratch import materialize_narrow

Weights = Sequence[float] | Mapping[str | None, float]

MAX_REPEATS = 3
MAX_NEWTON_STEPS = 100

# A tilt has converged once its source is within half a word, or this relative tolerance, of its target.
# The rounding step absorbs the remaining error.
TOLERANCE = 1e-6

_IDENTITY_COLUMNS = (DOC_ID, TEXT, SOURCE)
_SOURCE_KEY = ("source_high", "source_low")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 27,
) -> DataFrame:
    """Compute the number of copies to sample for each row of ``documents`` (``doc_id``, ``text``, ``source``).

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is cycled
    over the sources in code-point order. Null is treated as a separate source and sorts last. The word budget,
    ``budget`` times the total word count, is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources.

    The result has ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the words ``taken``,
    ``copies`` and the unrounded sampling ``rate``. The words taken from a source are within half a document of its
    target. Null and blank texts have size 0 and one copy. Null ids pass through, and duplicate rows are sampled
    individually. The result is deterministic for the same rows and seed, regardless of order or partitioning.
    """
    mix_df = _compute_copy_counts(documents, weights, budget, max_repeats, seed)
    words_taken = (col(COPIES) * col("size")).alias("taken")
    return mix_df.select(
        DOC_ID, "size", "source_size", "target", words_taken, COPIES, "rate"
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 27,
) -> DataFrame:
    """Resample ``documents`` using the copy counts from ``plan_mix``, preserving all columns."""
    mix_df = materialize_narrow(
        _compute_copy_counts(documents, weights, budget, max_repeats, seed).select(
            *CONTENT_KEY_COLUMNS, COPIES
        )
    )
    return resample_documents(documents, _IDENTITY_COLUMNS, mix_df, mix_df)


def _compute_copy_counts(
    documents: DataFrame, weights: Weights, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_repeats < 1:
        raise ValueError(
            "a mix needs weights and a budget of 0 or more, and at least one repeat"
        )
    key_cols = [
        *content_key(*_IDENTITY_COLUMNS),
        *content_key(SOURCE, names=_SOURCE_KEY),
    ]
    sizes_df = materialize_narrow(
        documents.select(DOC_ID, SOURCE, *key_cols, word_count(col(TEXT)).alias("size"))
    )
    histogram_df = materialize_narrow(
        sizes_df.groupBy(SOURCE, *_SOURCE_KEY, "size").agg(F.sum("size").alias("words"))
    )
    sources_df = histogram_df.groupBy(SOURCE, *_SOURCE_KEY).agg(
        F.sum("words").alias("source_size"), F.min(nullifzero("size")).alias("shortest")
    )
    targets_df = _with_target_words(
        materialize_narrow(_with_weights(sources_df, weights).drop(SOURCE)),
        budget,
        max_repeats,
    )
    tilts_df = _solve_tilts(histogram_df.drop(SOURCE), targets_df, max_repeats)
    numbered_df = expand_duplicates(collapse_duplicates(sizes_df.drop(SOURCE)))
    return _round_rates_to_copies(
        attach(numbered_df, tilts_df, _SOURCE_KEY).withColumn(
            "rate", _sampling_rate(max_repeats)
        ),
        seed,
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source_name = col(SOURCE).cast("string")
    if isinstance(weights, Mapping):
        named_weights = {
            key: weight for key, weight in weights.items() if key is not None
        }
        position = array_position(
            lit(list(named_weights)).cast("array<string>"), source_name
        )
        mapped_weight = get(
            lit([0.0, *map(float, named_weights.values())]), position.cast("int")
        )
        return sources_df.withColumn(
            "weight", coalesce(mapped_weight, lit(float(weights.get(None, 0))))
        )
    # UTF-8 byte order matches code-point order, regardless of the column's collation.
    sort_key = source_name.cast("binary").asc_nulls_last()
    partitioned_df = sources_df.repartitionByRange(sort_key).withColumns(
        {"range_no": spark_partition_id(), "rank": lit(1)}
    )
    ranked_df = with_running_totals(
        materialize_narrow(partitioned_df), ["rank"], col("range_no"), [sort_key]
    )
    weight = get(
        lit(list(map(float, weights))),
        ((col("running_rank") - 1) % len(weights)).cast("int"),
    )
    return ranked_df.select(*sources_df.columns, weight.alias("weight"))


def _with_target_words(
    sources_df: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    word_cap = col("source_size") * max_repeats
    words_per_weight, previous_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= word_cap
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, word_cap).otherwise(0)),
            _deterministic_sum(when(~is_capped, weight), scale=18),
        ).first()
        if num_capped == previous_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, word_cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight, (budget * total_words - capped_words) / uncapped_weight
        )
        previous_num_capped = num_capped


def _solve_tilts(
    histogram_df: DataFrame, sources_df: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for each source's ``tilt``, and compute the ``spare`` words left after rounding every rate down.

    The gradient of the dual is the supplied word count minus the target. Newton steps are taken on the logs of the two,
    where the problem is nearly linear. A step that would leave the interval bracketing the root falls back to bisection.
    """
    target = col("target")
    supplied = col("supplied")
    tilt = col("tilt")
    # Initial bracket: at these tilts even the shortest document's rate reaches the cap, or drops to the target ratio.
    high = coalesce((math.log(max_repeats) + 1e-9) / col("shortest"), lit(0.0))
    target_ratio = greatest(try_divide(target, "source_size"), lit(1e-300))
    low = coalesce(log(least(target_ratio, lit(1.0))) / col("shortest"), lit(0.0))
    initial_tilt = (
        when(target >= col("source_size") * max_repeats, high)
        .when(target == 0, low)
        .otherwise(0.0)
    )
    static_cols = [*_SOURCE_KEY, "source_size", "target"]
    state_df = sources_df.select(
        *static_cols, low.alias("low"), high.alias("high"), initial_tilt.alias("tilt")
    )
    num_sources = sources_df.count()

    rate = _sampling_rate(max_repeats)
    agg_exprs = [
        _deterministic_sum(col("words") * rate).alias("supplied"),
        _deterministic_sum(
            when(rate < max_repeats, col("words") * rate * col("size"))
        ).alias("curvature"),
        (target - F.sum(col("words") * floor(rate))).alias("spare"),
    ]
    is_unconverged = F.abs(supplied - target) > greatest(TOLERANCE * target, lit(0.5))
    low = when(supplied < target, tilt).otherwise(col("low"))
    high = when(supplied > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + try_divide(
        (log(target) - log(supplied)) * supplied, "curvature"
    )
    next_tilt = (
        when(~is_unconverged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_NEWTON_STEPS):
        joined_df = join_unique(histogram_df, state_df, _SOURCE_KEY, num_sources)
        evaluated_df = materialize_narrow(
            joined_df.groupBy(*state_df.columns).agg(*agg_exprs)
        )
        if evaluated_df.filter(is_unconverged).isEmpty():
            return evaluated_df.select(*static_cols, "tilt", "spare")
        state_df = evaluated_df.select(
            *static_cols, low.alias("low"), high.alias("high"), next_tilt.alias("tilt")
        )
    raise RuntimeError(f"the tilts did not converge in {MAX_NEWTON_STEPS} steps")


def _round_rates_to_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round each rate down to a copy count, then assign extra copies by Pareto sampling (Rosén, 1997).

    Rows are ordered by a random priority that favours large fractional parts, and each gets one extra copy until its
    source's spare words run out. Long documents are pushed to either end of the order, so short ones fill the remainder.
    """
    random_value = seeded_random_fraction(seed, "mix", *CONTENT_KEY_COLUMNS, COPY_NO)
    fractional_part = col("rate") % 1
    priority = (_log_odds(random_value) - _log_odds(fractional_part)) * (
        col("size") + 1
    ) ** 2
    extra_copy_words = when(fractional_part > 0, col("size")).otherwise(0)
    prioritised_df = materialize_narrow(
        rates_df.withColumns({"priority": priority, "claim": extra_copy_words})
    )
    # Chosen so that no bucket exceeds one task's share of even the largest source, with few bucket totals to combine.
    bucket = magnitude_bucket(
        col("priority"), math.ceil(get_shuffle_partitions(rates_df) / 4)
    )
    totals_df = with_running_totals(
        prioritised_df,
        ["claim"],
        bucket,
        ["priority", *CONTENT_KEY_COLUMNS, COPY_NO],
        _SOURCE_KEY,
    )
    gets_extra_copy = (col("claim") > 0) & (
        col("running_claim") - col("claim") / 2 < col("spare")
    )
    return totals_df.withColumn(COPIES, floor("rate") + gets_extra_copy.cast("int"))


def _sampling_rate(max_repeats: int) -> Column:
    """Return the capped sampling rate. The exponent is clamped so the rate stays above 0 and the row can still be sampled."""
    return least(
        exp(greatest(col("tilt") * col("size"), lit(-60.0))), lit(float(max_repeats))
    )


def _log_odds(probability: Column) -> Column:
    return coalesce(log(probability) - log1p(-probability), lit(0.0))


def _deterministic_sum(values: Column, scale: int = 8) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum(values.cast(f"decimal(38, {scale})")).cast("double")
