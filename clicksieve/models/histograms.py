"""A histogram-based random forest of shallow trees, trained on any number of weighted examples.

Spark ML samples each row independently, so it needs every duplicate as a separate row, and an oversampled log is mostly
duplicates. The Poisson(1) samples of n duplicates sum to one Poisson(n) sample, which gives the same bootstrap from the
distinct rows alone. Each level then takes one pass, in which tasks count their examples by node, feature, bin and label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicksieve.models.bagging import (
    BaggedModel,
    prune_redundant_leaves,
    compute_quantile_thresholds,
)
from clicksieve.models.linear import as_block, unpack_blocks
from clicksieve.models.newton_trees import LEAF, RegressionTree
from clicksieve.models.training_set import EXAMPLE_ID, WEIGHT, TrainingSet
from clicksieve.models.tree_sums import to_column_matrix
from clicksieve.schema import LABEL
from clicksieve.sources.scratch import materialize, scratch_scope
from clicksieve.sources.shipping import ship_library

# Each level's histograms are collected to the driver. Their size depends on the hyperparameters, not the row count.
MAX_HISTOGRAM_CELLS = 2_000_000

# Bin edges are quantiles of a uniform sample of about this many rows, as in Spark ML with 500 bins.
QUANTILE_SAMPLE_ROWS = 250_000


class _LevelSplits(NamedTuple):
    """One level's splits, one row per tree. Node n routes bins up to ``last_bin`` to child 2n, the rest to 2n + 1."""

    feature: np.ndarray
    last_bin: np.ndarray
    share: np.ndarray


def can_use_histograms(
    num_features: int, num_trees: int, max_depth: int, max_bins: int
) -> bool:
    return (
        max_depth > 0
        and num_trees * 2**max_depth * _num_candidate_features(num_features) * max_bins
        <= MAX_HISTOGRAM_CELLS
    )


def fit_histogram_forest(
    training: TrainingSet, num_trees: int, max_depth: int, max_bins: int, seed: int
) -> BaggedModel:
    """Grow all trees level by level while splits reduce Gini impurity, sampling sqrt(features) candidates per node."""
    spark = training.examples.sparkSession
    num_features = len(training.features)
    seed = seed % 2**64
    ship_library(spark)
    examples = training.examples.select(EXAMPLE_ID, *training.features, LABEL, WEIGHT)
    bin_edges = _compute_bin_edges(
        examples,
        training.features,
        min(1.0, QUANTILE_SAMPLE_ROWS / training.size),
        max_bins,
        seed,
    )
    rng, levels = np.random.default_rng(seed), []
    with scratch_scope(spark):
        blocks_df = materialize(
            _build_bootstrap_blocks(examples, bin_edges, num_trees, seed)
        )
        for level_no in range(max_depth):
            candidates = rng.random((num_trees, 2**level_no, num_features)).argsort()[
                ..., : _num_candidate_features(num_features)
            ]
            level, child_rates = _find_best_splits(
                _compute_level_histograms(blocks_df, levels, candidates, max_bins),
                candidates,
            )
            levels.append(level)
    levels.append(
        _LevelSplits(
            np.full(child_rates.shape, LEAF),
            np.full(child_rates.shape, max_bins),
            child_rates,
        )
    )
    splits_by_tree = zip(*map(np.hstack, zip(*levels)))
    return BaggedModel(
        training.features,
        tuple(
            prune_redundant_leaves(_build_tree(*splits, bin_edges))
            for splits in splits_by_tree
        ),
    )


def _num_candidate_features(num_features: int) -> int:
    return math.ceil(math.sqrt(num_features))


def _batches_with_rng(
    batches: Iterator[pa.RecordBatch], *seed: int
) -> Iterator[tuple[np.ndarray, np.random.Generator]]:
    """Yield each batch as a matrix with an RNG seeded by the partition's first example ID, so retries are deterministic."""
    rng = None
    for batch in batches:
        rng = rng or np.random.default_rng(
            [*seed, batch[EXAMPLE_ID][0].as_py() % 2**64]
        )
        yield to_column_matrix(batch.columns[1:]), rng


def _compute_bin_edges(
    examples: DataFrame,
    features: Sequence[str],
    fraction: float,
    max_bins: int,
    seed: int,
) -> list[np.ndarray]:
    column_names = [*features, WEIGHT]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, rng in _batches_with_rng(batches, seed, 1):
            weights = rng.binomial(columns[-1].astype(np.int64), fraction)
            yield pa.record_batch(
                list(np.vstack([columns[:-2], weights]).compress(weights > 0, axis=1)),
                column_names,
            )

    sample_df = examples.mapInArrow(
        sample_partition, ", ".join(f"`{name}` double" for name in column_names)
    )
    *columns, weights = to_column_matrix(sample_df.toArrow().columns)
    return [
        compute_quantile_thresholds(values, weights, max_bins) for values in columns
    ]


def _build_bootstrap_blocks(
    examples: DataFrame, bin_edges: Sequence[np.ndarray], num_trees: int, seed: int
) -> DataFrame:
    """Pack the examples into blocks of binned features, the label, and one bootstrap weight per tree."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, rng in _batches_with_rng(batches, seed, 2):
            binned = [
                edges.searchsorted(values) for edges, values in zip(bin_edges, columns)
            ]
            weights = rng.poisson(columns[-1][:, None], (columns.shape[1], num_trees))
            arrays = [
                array.astype(np.min_scalar_type(int(array.max())))
                for array in (*binned, columns[-2], *weights.T)
            ]
            yield as_block(pa.record_batch(arrays, list(map(str, range(len(arrays))))))

    return examples.mapInArrow(pack_partition, "block binary")


def _compute_level_histograms(
    blocks_df: DataFrame,
    levels: Sequence[_LevelSplits],
    candidates: np.ndarray,
    max_bins: int,
) -> np.ndarray:
    """Count the bootstrapped rows in the level after ``levels`` by tree, node, candidate feature, bin and label."""
    num_trees, num_nodes, num_candidates = candidates.shape
    shape = (num_trees, num_candidates, num_nodes, max_bins, 2)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (num_trees, num_candidates, num_nodes * max_bins * 2), np.int64
        )
        for batch in unpack_blocks(batches):
            columns = np.array(
                [column.to_numpy() for column in batch.columns], np.int64
            )
            num_rows = batch.num_rows
            row_idx = np.arange(num_rows)
            labels = columns[-num_trees - 1]
            for tree_no, weights in enumerate(columns[-num_trees:]):
                node_idx = np.zeros(num_rows, np.int64)
                for feature, last_bin, _ in levels:
                    row_bins = columns.take(
                        (np.maximum(feature[tree_no], 0) * num_rows).take(node_idx)
                        + row_idx
                    )
                    node_idx = 2 * node_idx + (
                        row_bins > last_bin[tree_no].take(node_idx)
                    )
                for histogram, feature in zip(counts[tree_no], candidates[tree_no].T):
                    np.add.at(
                        histogram,
                        (
                            node_idx * max_bins
                            + columns.take(
                                (feature * num_rows).take(node_idx) + row_idx
                            )
                        )
                        * 2
                        + labels,
                        weights,
                    )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_idx, counts.take(nonzero_idx)], ["place", "rows"]
        )

    count_table = (
        blocks_df.mapInArrow(count_partition, "place bigint, rows bigint")
        .groupBy("place")
        .sum("rows")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(count_table[0].to_numpy(), count_table[1].to_numpy())
    return totals.swapaxes(1, 2)


def _find_best_splits(
    counts: np.ndarray, candidates: np.ndarray
) -> tuple[_LevelSplits, np.ndarray]:
    """Return the level's best splits and each child's download rate. A leaf routes all rows to its left child."""
    num_trees, num_nodes, _, num_bins, _ = counts.shape
    left_counts = counts.cumsum(axis=3).reshape(num_trees, num_nodes, -1, 2)
    right_counts = (left_counts[:, :, -1:] - left_counts).astype(float)
    cross_diffs = (
        left_counts[..., 1] * right_counts[..., 0]
        - left_counts[..., 0] * right_counts[..., 1]
    )
    gains = cross_diffs**2 / np.maximum(
        left_counts.sum(axis=-1) * right_counts.sum(axis=-1), 1
    )
    nodes = np.indices((num_trees, num_nodes))
    best_idx = gains.argmax(axis=2)
    is_split = gains[*nodes, best_idx] > 0

    def download_rate(label_counts: np.ndarray) -> np.ndarray:
        return label_counts[..., 1] / np.maximum(label_counts.sum(axis=-1), 1)

    feature = np.where(is_split, candidates[*nodes, best_idx // num_bins], LEAF)
    last_bin = np.where(is_split, best_idx % num_bins, num_bins)
    child_counts = np.stack(
        [left_counts[*nodes, best_idx], right_counts[*nodes, best_idx]], axis=2
    )
    return _LevelSplits(
        feature, last_bin, download_rate(left_counts[:, :, -1])
    ), download_rate(child_counts).reshape(num_trees, -1)


def _build_tree(
    feature: np.ndarray,
    last_bin: np.ndarray,
    download_rates: np.ndarray,
    bin_edges: Sequence[np.ndarray],
) -> RegressionTree:
    """Build a tree from the reachable nodes of a complete binary tree stored in level order."""
    queue, nodes = [0], []
    for node in queue:
        if feature[node] == LEAF:
            nodes.append((LEAF, 0.0, 0, 0, download_rates[node]))
        else:
            threshold = bin_edges[feature[node]][last_bin[node]]
            nodes.append(
                (
                    feature[node],
                    threshold,
                    len(queue),
                    len(queue) + 1,
                    download_rates[node],
                )
            )
            queue += [2 * node + 1, 2 * node + 2]
    return RegressionTree(
        *map(np.array, zip(*nodes), (np.int32, float, np.int32, np.int32, float))
    )
