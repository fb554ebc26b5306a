"""Vectorised scoring of tree ensembles by summing leaf values.

Feature values are rank-encoded against sorted cut points once for all trees. Each node then packs into one integer,
so descending one level takes two lookups and no branching.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from clicksieve.models.newton_trees import LEAF, RegressionTree
from clicksieve.sources.shipping import ship_library

# Sized so that a block of ranks stays in the CPU cache while all trees are traversed.
BLOCK_CELLS = 72_000
_OFFSET_BITS = BLOCK_CELLS.bit_length()


class PackedTree(NamedTuple):
    """A bit-packed tree. From low to high bits, a node holds its feature's block offset, negated cut and left child.

    Adding a rank above the cut carries into the child field, selecting the right child. A leaf points to itself.
    """

    nodes: np.ndarray
    steps: np.ndarray
    depth: int


class RankEncoder:
    """Encodes values as ranks in each feature's sorted ``cuts``, which must cover all thresholds or all input values."""

    def __init__(self, cuts: Sequence[np.ndarray]):
        self.cuts = cuts
        self.block_rows = BLOCK_CELLS // len(cuts)
        self.child_shift = _OFFSET_BITS + max(map(len, cuts)).bit_length()

    @classmethod
    def of_trees(cls, trees: Sequence[RegressionTree], features: int) -> RankEncoder:
        thresholds_by_feature = (
            [tree.threshold[tree.feature == feature] for tree in trees]
            for feature in range(features)
        )
        return cls(
            [
                np.unique(np.concatenate([[], *thresholds]))
                for thresholds in thresholds_by_feature
            ]
        )

    def pack(self, tree: RegressionTree) -> PackedTree:
        n_nodes = len(tree.feature)
        split_nodes = np.flatnonzero(tree.feature != LEAF)
        if self.child_shift + n_nodes.bit_length() > 63:
            raise ValueError(
                f"a tree of {n_nodes} nodes is too large for features with so many values"
            )
        positions = np.zeros(n_nodes, np.int64)
        left_pos = 1 + 2 * np.arange(len(split_nodes))
        positions[tree.lower[split_nodes]], positions[tree.upper[split_nodes]] = (
            left_pos,
            left_pos + 1,
        )
        nodes = np.arange(n_nodes) << self.child_shift
        leaf_values = np.empty(n_nodes)
        split_features = tree.feature[split_nodes]
        for feature, cuts in enumerate(self.cuts):
            split_idx = np.flatnonzero(split_features == feature)
            threshold_ranks = (
                np.searchsorted(cuts, tree.threshold[split_nodes[split_idx]], "right")
                << _OFFSET_BITS
            )
            nodes[positions[split_nodes[split_idx]]] = (
                ((left_pos[split_idx] + 1) << self.child_shift)
                - threshold_ranks
                + feature * self.block_rows
            )
        leaf_values[positions] = tree.step
        return PackedTree(nodes, leaf_values, _tree_depth(tree))

    def blocks(self, columns: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Rank-encode ``columns``, of shape (n_features, n_rows), into a list of (row count, ranks) blocks."""
        blocks = []
        for start in range(0, columns.shape[1], self.block_rows):
            block = columns[:, start : start + self.block_rows]
            ranks = np.zeros((len(self.cuts), self.block_rows), np.int64)
            for feature_ranks, cuts, values in zip(ranks, self.cuts, block):
                feature_ranks[: len(values)] = np.where(
                    np.isnan(values), 0, np.searchsorted(cuts, values)
                )
            blocks.append((block.shape[1], ranks.ravel() << _OFFSET_BITS))
        return blocks

    def add_up(
        self,
        trees: Sequence[PackedTree],
        blocks: Sequence[tuple[int, np.ndarray]],
        start: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return ``start`` plus each row's leaf values, accumulated in tree order."""
        totals = np.zeros(sum(n_rows for n_rows, _ in blocks)) + start
        totals_by_block = np.split(
            totals, range(self.block_rows, len(totals), self.block_rows)
        )
        offset_mask = np.int64(2**_OFFSET_BITS - 1)
        shift = np.int64(self.child_shift)
        for block_totals, (n_rows, ranks) in zip(totals_by_block, blocks):
            row_ids = np.arange(n_rows)
            roots = np.zeros(n_rows, np.int64)
            for nodes, leaf_values, depth in trees:
                current = roots
                for _ in range(depth):
                    current = nodes.take(current, mode="wrap")
                    flat_idx = current & offset_mask
                    flat_idx += row_ids
                    current += ranks.take(flat_idx, mode="wrap")
                    current >>= shift
                block_totals += leaf_values.take(current)
        return totals


def tree_score(
    spark: SparkSession,
    trees: Sequence[RegressionTree],
    features: Sequence[str],
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
    start: str | None = None,
) -> Column:
    """Apply ``finish`` to the summed leaf values. ``start`` optionally names a column with the sum of earlier trees."""
    n_features = len(features)
    encoder = RankEncoder.of_trees(trees, n_features)
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (encoder, [encoder.pack(tree) for tree in trees])
    )

    @arrow_udf("double")
    def score(*arrays: pa.Array) -> pa.Array:
        worker_encoder, packed_trees = broadcast_model.value
        columns = to_column_matrix(arrays)
        return pa.array(
            finish(
                worker_encoder.add_up(
                    packed_trees,
                    worker_encoder.blocks(columns[:n_features]),
                    *columns[n_features:],
                )
            )
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into every expression and filter that uses it.
    return score.asNondeterministic()(*features, *([start] if start else []))


def sum_tree_outputs(
    spark: SparkSession,
    tree_groups: Sequence[Sequence[RegressionTree]],
    features: Sequence[str],
) -> Column:
    """Return an array column of summed leaf values per tree group. Each row is sent to Python and encoded only once."""
    encoder = RankEncoder.of_trees(
        [tree for trees in tree_groups for tree in trees], len(features)
    )
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (encoder, [[encoder.pack(tree) for tree in trees] for trees in tree_groups])
    )

    @arrow_udf("array<double>")
    def sum_leaf_values(*arrays: pa.Array) -> pa.Array:
        worker_encoder, packed_groups = broadcast_model.value
        blocks = worker_encoder.blocks(to_column_matrix(arrays))
        sums = np.column_stack(
            [worker_encoder.add_up(trees, blocks) for trees in packed_groups]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(packed_groups), dtype=np.int32),
            sums.ravel(),
        )

    return sum_leaf_values.asNondeterministic()(*features)


def to_column_matrix(arrays: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.array([np.asarray(array) for array in arrays], float)


def _tree_depth(tree: RegressionTree) -> int:
    depth, level = 0, np.zeros(1, np.intp)
    while len(level := level[tree.feature[level] != LEAF]):
        depth = depth + 1
        level = np.append(tree.lower[level], tree.upper[level])
    return depth
