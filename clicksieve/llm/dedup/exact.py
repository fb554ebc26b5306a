"""Exact deduplication using counting quotient filters, with byte-for-byte verification.

Each task counts text fingerprints in one small filter per shard of the fingerprint space, and the filters are then
merged by shard. A text whose fingerprint occurs once is unique, so only the remaining candidates are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clicksieve.llm.common.batches import ColumnBatch, coalesce_batches, map_batches
from clicksieve.llm.common.columns import DOC_ID, TEXT
from clicksieve.llm.dedup.quotient_filter import QuotientFilter, merge_in_tiers
from clicksieve.operators.lookup import FREQUENCY, LookupTable, get_shuffle_partitions
from clicksieve.sources.scratch import materialize, materialize_narrow

FINGERPRINT_BITS = 56

# Maximum number of fingerprints a task counts at once, and the approximate maximum size of a merged filter.
FINGERPRINTS_PER_FILTER = 2_000_000

# Approximate number of rows per salt when verifying the duplicates of a text.
ROWS_PER_SALT = 128


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``documents``.

    Texts are compared byte for byte regardless of length, with null treated as empty. Each duplicate group keeps the
    row with the largest ``doc_id``; null ids rank lowest. Identical rows count as ordinary duplicates, so exactly one
    row per group is kept. Lowering ``fingerprint_bits`` sends more texts to verification without affecting the result.
    """
    texts = documents.select(
        DOC_ID, _content(col(TEXT)), _fingerprint(fingerprint_bits)
    )
    digest = sha2("content", 256).alias("text_sha256")
    digests = materialize_narrow(texts.select(DOC_ID, "fingerprint", digest))
    duplicate_lookup = find_duplicate_fingerprints(digests, fingerprint_bits)
    unique_df = duplicate_lookup.attach(digests).filter("salts IS NULL")
    verified_df = _verify_duplicates(
        materialize(duplicate_lookup.attach(texts).filter("salts IS NOT NULL"))
    )
    is_kept = (col("rank") == col("winner")).alias("kept")
    return verified_df.select(
        DOC_ID, col("winner")[DOC_ID].alias("keep_id"), "group_size", is_kept, digest
    ).union(unique_df.select(DOC_ID, DOC_ID, lit(1), lit(True), "text_sha256"))


def drop_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Ties are broken arbitrarily."""
    packed_df = documents.select(
        _fingerprint(fingerprint_bits), struct("*").alias("document")
    )
    duplicate_lookup = find_duplicate_fingerprints(
        materialize_narrow(packed_df.select("fingerprint")), fingerprint_bits
    )
    # Both branches select the whole struct and unpack it last, so they can reuse the exchange if the lookup shuffles.
    flagged_df = duplicate_lookup.attach(packed_df).drop("fingerprint")
    document = col("document")
    candidate_groups = flagged_df.filter("salts IS NOT NULL").groupBy(
        _content(document[TEXT])
    )
    deduplicated_df = candidate_groups.agg(
        max_by(document, struct(document[DOC_ID])).alias("document")
    )
    result = (
        flagged_df.filter("salts IS NULL")
        .select(document)
        .union(deduplicated_df.select(document))
    )
    return result.select(inline(array(document)))


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> LookupTable:
    """Return a lookup of the duplicate ``fingerprint`` values in a materialized DataFrame and their ``salts`` counts."""
    # Use as few shards as memory allows, since more shards only fragment each task's filters.
    shard_bits = min(
        max(df.count() // FINGERPRINTS_PER_FILTER, 4).bit_length(), bits - 1
    )
    build_fn = partial(_build_filters, bits=bits - shard_bits)
    filters = map_batches(
        df.select("fingerprint"), build_fn, "shard bigint, filter binary"
    )
    by_shard = filters.repartition(2**shard_bits, "shard").sortWithinPartitions("shard")
    counts_df = map_batches(
        by_shard,
        _merge_filters_and_find_duplicates,
        f"fingerprint bigint, {FREQUENCY} bigint",
    )
    num_salts = least(
        ceil(col(FREQUENCY) / ROWS_PER_SALT), lit(4 * get_shuffle_partitions(df))
    )
    return LookupTable.store(counts_df.withColumn("salts", num_salts), ["fingerprint"])


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Group materialized candidates by content, adding ``rank``, ``group_size`` and the maximum rank (``winner``).

    The fingerprint counts from the filters determine which groups fit in one task and which need salting.
    """
    # The file name and row index break ties between identical rows and are stable across task retries.
    ranked_df = candidates.withColumn(
        "rank", struct(DOC_ID, "_metadata.file_name", "_metadata.row_index")
    )
    group_keys = ["fingerprint", "content", "salts"]
    aggregations = {"winner": F.max("rank"), "group_size": count("*")}
    unskewed_df = ranked_df.filter("salts = 1")
    skewed_df = ranked_df.filter("salts > 1")
    group_stats = skewed_df.groupBy(*group_keys).agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    replicated_stats = group_stats.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    salted_df = skewed_df.withColumn("salt", pmod(xxhash64("rank"), col("salts")))
    windowed_df = unskewed_df.withColumns(
        {
            name: agg.over(Window.partitionBy(*group_keys))
            for name, agg in aggregations.items()
        }
    )
    return windowed_df.unionByName(
        salted_df.join(replicated_stats.hint("merge"), ["salt", *group_keys]).drop(
            "salt"
        )
    )


def _content(text: Column) -> Column:
    return coalesce(text.cast("string"), lit("")).cast("binary").alias("content")


def _fingerprint(bits: int) -> Column:
    if not 1 <= bits <= 63:
        raise ValueError("fingerprints have 1 to 63 bits")
    return shiftrightunsigned(xxhash64(_content(col(TEXT))), 64 - bits).alias(
        "fingerprint"
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[ColumnBatch]:
    """Shard fingerprints by their high bits and build one filter per shard over the low ``bits``."""
    for (fingerprints,) in coalesce_batches(batches, FINGERPRINTS_PER_FILTER):
        distinct, counts = np.unique(fingerprints, return_counts=True)
        shards, shard_starts = np.unique(distinct >> bits, return_index=True)
        parts = zip(
            np.split((distinct & (2**bits - 1)).astype(np.uint64), shard_starts[1:]),
            np.split(counts, shard_starts[1:]),
        )
        yield shards, [
            QuotientFilter.from_sorted(*part, bits).to_bytes() for part in parts
        ]


def _merge_filters_and_find_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["filter"].to_pylist())
    )
    for shard, group in groupby(rows, itemgetter(0)):
        merged = merge_in_tiers(QuotientFilter.from_bytes(data) for _, data in group)
        fingerprints, counts = merged.items()
        yield fingerprints[counts > 1].astype(np.int64) | (
            shard << merged.bits
        ), counts[counts > 1]
