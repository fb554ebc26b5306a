"""Similarity self-join of 64-bit fingerprints by Hamming distance.

A bucket is identified by a bit mask and the value of the masked bits. Each fingerprint is indexed in one bucket per bit
partition and probes the buckets within its thresholds. Oversized buckets are split by reapplying the pigeonhole
principle to the unmasked bits, which bounds the bucket size per task without losing any matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, count, lit

from clicksieve.llm.common.batches import (
    ColumnBatch,
    expand_ranges,
    coalesce_batches,
    map_batches,
)
from clicksieve.llm.common.components import EDGE_SCHEMA, compute_star_edges
from clicksieve.llm.dedup import pigeonhole
from clicksieve.llm.dedup.pigeonhole import BITS, ProbePlan
from clicksieve.operators.lookup import FREQUENCY, LookupTable
from clicksieve.session import create_small_df
from clicksieve.sources.scratch import materialize_narrow

MAX_DISTANCE = 15
MAX_BUCKET_ROWS = 1_000

_ENTRY_SCHEMA = "mask bigint, key bigint, node bigint, indexed boolean, probing boolean"
_BUCKET_KEY = ("mask", "key")
_ROWS_PER_STEP = 10_000
_CANDIDATES_PER_STEP = 1_000_000


def find_hamming_edges(
    nodes: DataFrame, distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within Hamming ``distance``.

    ``nodes`` must be materialized and have distinct ``node`` values.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")
    num_nodes = nodes.count()
    if not num_nodes or not distance:
        return create_small_df(nodes.sparkSession, [], EDGE_SCHEMA)
    plan = plan_probes(nodes.select("node"), num_nodes, distance)
    entries = map_batches(
        nodes.select("node"),
        partial(_generate_index_and_probe_entries, plan=plan),
        _ENTRY_SCHEMA,
    )
    small_buckets = []
    while (oversized := _find_oversized_buckets(entries, distance, bucket_rows)).size:
        flagged_df = materialize_narrow(oversized.attach(entries))
        small_buckets.append(flagged_df.filter("crowded IS NULL").drop("crowded"))
        split_fn = partial(_split_buckets, distance=distance)
        entries = map_batches(
            flagged_df.filter("crowded").drop("crowded"), split_fn, _ENTRY_SCHEMA
        )
    by_bucket = reduce(DataFrame.unionByName, small_buckets, entries).repartition(
        *_BUCKET_KEY
    )
    sorted_df = by_bucket.sortWithinPartitions(*_BUCKET_KEY, "node")
    return map_batches(
        sorted_df, partial(_verify_candidates, distance=distance), EDGE_SCHEMA
    )


def plan_probes(nodes: DataFrame, num_nodes: int, distance: int) -> ProbePlan:
    """Choose the bit partitions and precompute their candidate counts, using two aggregations over all fingerprints."""

    def count_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
        bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
        return (bits.T @ bits).ravel()

    cooccurrence = _sum_counters(nodes, count_cooccurrences, BITS * BITS).reshape(
        BITS, BITS
    )
    partitions = pigeonhole.group_correlated_bits(
        cooccurrence, num_nodes, pigeonhole.partition_count(num_nodes, distance)
    )
    blocks = [
        block
        for partition in partitions
        for block in pigeonhole.split_into_blocks(partition)
    ]
    offsets = np.cumsum([0, *(2 ** len(block) for block in blocks)])

    def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
        bins = [
            pigeonhole.extract_block_values(fingerprints, block) + start
            for block, start in zip(blocks, offsets)
        ]
        return np.bincount(np.concatenate(bins), minlength=offsets[-1])

    block_histograms = zip(
        blocks,
        np.split(_sum_counters(nodes, compute_histograms, offsets[-1]), offsets[1:-1]),
    )
    block_counts = {
        block: pigeonhole.counts_by_distance(histogram, distance)
        for block, histogram in block_histograms
    }
    return ProbePlan(distance, num_nodes, partitions, block_counts)


def _sum_counters(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], num_counters: int
) -> np.ndarray:
    """Sum the fixed-length counter arrays returned by ``count_fn`` over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        total = sum(
            (
                count_fn(chunk.view(np.uint64))
                for (chunk,) in coalesce_batches(batches, _ROWS_PER_STEP)
            ),
            np.zeros(num_counters),
        )
        yield np.flatnonzero(total), total[total != 0].astype(np.int64)

    table = (
        map_batches(nodes, sum_partition, "cell bigint, amount bigint")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(table[0].to_numpy(), table[1].to_numpy(), num_counters)


def _find_oversized_buckets(
    entries: DataFrame, distance: int, bucket_rows: int
) -> LookupTable:
    """Find the buckets with more than ``bucket_rows`` entries.

    Buckets with too few unmasked bits to split are skipped, since they are necessarily small.
    """
    bucket_sizes = entries.groupBy(*_BUCKET_KEY).agg(count("*").alias(FREQUENCY))
    oversized_df = bucket_sizes.filter(
        (col(FREQUENCY) > bucket_rows) & (BITS - bit_count("mask") > distance)
    )
    return LookupTable.store(
        oversized_df.withColumn("crowded", lit(True)), _BUCKET_KEY[::-1]
    )


def _build_entries(
    mask: int,
    keys: np.ndarray,
    nodes: np.ndarray,
    indexed: np.ndarray | bool,
    probing: np.ndarray | bool,
) -> ColumnBatch:
    int_columns = (np.full(len(keys), mask, np.uint64), keys, nodes)
    return [
        *(column.view(np.int64) for column in int_columns),
        *(np.full(len(keys), flag) for flag in (indexed, probing)),
    ]


def _generate_index_and_probe_entries(
    batches: Iterator[pa.RecordBatch], plan: ProbePlan
) -> Iterator[ColumnBatch]:
    for (chunk,) in coalesce_batches(batches, _ROWS_PER_STEP):
        nodes = chunk.view(np.uint64)
        for partition, thresholds in zip(plan.partitions, plan.thresholds(nodes)):
            mask = pigeonhole.bits_to_mask(partition)
            keys = nodes & np.uint64(mask)
            yield _build_entries(mask, keys, nodes, True, thresholds >= 0)
            for num_flips in range(1, thresholds.max() + 1):
                should_probe = thresholds >= num_flips
                for flip_mask in pigeonhole.generate_flip_masks(partition, num_flips):
                    yield _build_entries(
                        mask,
                        keys[should_probe] ^ flip_mask,
                        nodes[should_probe],
                        False,
                        True,
                    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[ColumnBatch]:
    """Split buckets by dividing their unmasked bits into ``distance + 1`` groups.

    Fingerprints within ``distance`` agree on at least one group, so they still share a bucket.
    """
    for batch in batches:
        masks, keys, nodes = (
            batch[name].to_numpy().view(np.uint64) for name in (*_BUCKET_KEY, "node")
        )
        indexed, probing = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("indexed", "probing")
        )
        for mask in np.unique(masks).tolist():
            selected, unmasked_bits = masks == mask, [
                bit for bit in range(BITS) if not mask >> bit & 1
            ]
            for group_mask in (
                pigeonhole.bits_to_mask(unmasked_bits[i :: distance + 1])
                for i in range(distance + 1)
            ):
                split_keys = keys[selected] | (nodes[selected] & np.uint64(group_mask))
                yield _build_entries(
                    mask | group_mask,
                    split_keys,
                    nodes[selected],
                    indexed[selected],
                    probing[selected],
                )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[ColumnBatch]:
    """Compare each probe with the indexed fingerprints after it in its bucket and yield edges for the matches.

    Matches with earlier fingerprints are found by those fingerprints' own probes.
    """
    for bucket_ends, nodes, indexed, probing in _iter_complete_buckets(batches):
        targets = nodes[indexed]
        target_offsets = np.cumsum(indexed)
        probes = nodes[probing]
        starts = target_offsets[probing]
        counts = (target_offsets[bucket_ends - 1] - target_offsets)[probing]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _CANDIDATES_PER_STEP)) + 1
        )
        for chunk in np.split(np.arange(len(probes)), split_points):
            probe_idx, target_idx = expand_ranges(starts[chunk], counts[chunk])
            left = probes[chunk][probe_idx]
            right = targets[target_idx]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            yield compute_star_edges(left[is_match], right[is_match])


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield sorted entries in chunks of whole buckets, as arrays of bucket end offset, node, indexed and probing."""
    pending = None
    for chunk in coalesce_batches(batches, _ROWS_PER_STEP):
        columns = (
            chunk
            if pending is None
            else [np.concatenate(parts) for parts in zip(pending, chunk)]
        )
        boundaries = np.append(
            0, np.flatnonzero(np.diff(columns[0]) | np.diff(columns[1])) + 1
        )
        yield [
            np.repeat(boundaries[1:], np.diff(boundaries)),
            *(column[: boundaries[-1]] for column in columns[2:]),
        ]
        pending = [column[boundaries[-1] :] for column in columns]
    if pending is not None:
        yield [np.full(len(pending[0]), len(pending[0])), *pending[2:]]
