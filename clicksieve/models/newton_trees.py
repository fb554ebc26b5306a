"""Array-based regression trees for gradient boosting: fitting on gradients and Hessians, and prediction."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = -1
TREE_SCHEMA = "feature array<int>, threshold array<double>, lower array<int>, upper array<int>, step array<double>"

MIN_GAIN = 1e-6


class RegressionTree(NamedTuple):
    """Binary tree in which node n routes a row to ``lower[n]`` if ``feature[n] <= threshold[n]``, else ``upper[n]``."""

    feature: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    step: np.ndarray

    def apply(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. ``columns`` has shape (n_features, n_rows)."""
        return self.step.take(self.leaves(columns))

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        n_rows = columns.shape[1]
        leaf_ids = np.zeros(n_rows, np.intp)
        row_ids = np.arange(n_rows)
        node_ids = np.zeros(n_rows, np.intp)
        children = np.column_stack([self.lower, self.upper]).ravel()
        offsets = self.feature.astype(np.intp) * n_rows
        while len(active := np.flatnonzero(self.feature.take(node_ids) != LEAF)):
            row_ids = row_ids.take(active)
            node_ids = node_ids.take(active)
            node_ids = children.take(
                2 * node_ids
                + (
                    columns.take(offsets.take(node_ids) + row_ids)
                    > self.threshold.take(node_ids)
                )
            )
            leaf_ids[row_ids] = node_ids
        return leaf_ids


class TreeParams(NamedTuple):
    """Tree hyperparameters. ``min_leaf_weight`` is a leaf's minimum Hessian sum and ``leaf_penalty`` its L2 penalty."""

    depth: int
    min_leaf_weight: float
    leaf_penalty: float


def grow_tree(
    columns: np.ndarray,
    features: np.ndarray,
    sorted_rows: np.ndarray,
    grad_hess: np.ndarray,
    params: TreeParams,
) -> RegressionTree:
    """Grow a Newton boosting tree level by level, using the exact greedy algorithm of Chen and Guestrin (2016).

    ``sorted_rows[i]`` holds the training row indices sorted by candidate feature ``features[i]``. ``grad_hess`` packs
    each row's negative gradient (real part) and Hessian (imaginary part), so a single sum accumulates both.
    """
    values = columns[features[:, None], sorted_rows]
    node_sizes = np.array([sorted_rows.shape[1]])
    node_sums = grad_hess.take(sorted_rows[0]).sum(keepdims=True)
    levels = []
    next_node = 1
    goes_left = np.zeros(len(grad_hess), bool)
    while len(node_sums):
        level = make_leaf_nodes(node_sums.real / (node_sums.imag + params.leaf_penalty))
        levels.append(level)
        if len(levels) > params.depth or not sorted_rows.size:
            break
        nodes, feature_idx, split_pos, left_sums = _find_best_splits(
            values, grad_hess.take(sorted_rows), node_sizes, node_sums, params
        )
        level.feature[nodes] = features[feature_idx]
        level.threshold[nodes] = between(
            values[feature_idx, split_pos], values[feature_idx, split_pos + 1]
        )
        level.lower[nodes], level.upper[nodes] = next_node + np.arange(
            2 * len(nodes)
        ).reshape(2, -1)
        next_node += 2 * len(nodes)

        # Place all left children before all right children, which keeps each feature sorted within every node.
        active = np.flatnonzero(np.repeat(level.feature != LEAF, node_sizes))
        goes_left[sorted_rows[np.repeat(feature_idx, node_sizes[nodes]), active]] = (
            active <= np.repeat(split_pos, node_sizes[nodes])
        )
        flat_idx = (
            active + sorted_rows.shape[1] * np.arange(len(sorted_rows))[:, None]
        ).ravel()
        is_left = goes_left.take(sorted_rows.take(flat_idx))
        flat_idx = np.hstack(
            [
                flat_idx.compress(mask).reshape(len(sorted_rows), -1)
                for mask in (is_left, ~is_left)
            ]
        )
        sorted_rows, values = sorted_rows.take(flat_idx), values.take(flat_idx)
        right_sizes = np.cumsum(node_sizes)[nodes] - 1 - split_pos
        node_sizes = np.append(node_sizes[nodes] - right_sizes, right_sizes)
        node_sums = np.append(left_sums, node_sums[nodes] - left_sums)
    return RegressionTree(*map(np.concatenate, zip(*levels)))


def _find_best_splits(
    values: np.ndarray,
    grad_hess: np.ndarray,
    node_sizes: np.ndarray,
    node_sums: np.ndarray,
    params: TreeParams,
) -> tuple[np.ndarray, ...]:
    """Return the nodes to split and, for each, the feature index, last left-child position and left-child sum."""
    node_ends = np.cumsum(node_sizes)
    grad_hess[:, node_ends[:-1]] -= node_sums[:-1]
    left_sums = np.cumsum(grad_hess, axis=1, out=grad_hess)
    right_sums = np.repeat(node_sums, node_sizes) - left_sums

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + params.leaf_penalty)

    is_valid = np.minimum(left_sums.imag, right_sums.imag) >= params.min_leaf_weight
    is_valid[:, :-1] &= values[:, :-1] < values[:, 1:]
    is_valid[:, node_ends - 1] = False
    gains = (structure_score(left_sums) + structure_score(right_sums)) * is_valid
    max_gain_by_pos = gains.max(axis=0)
    max_gain_by_node = np.maximum.reduceat(max_gain_by_pos, node_ends - node_sizes)
    nodes = np.flatnonzero(max_gain_by_node > structure_score(node_sums) + MIN_GAIN)
    best_pos = np.flatnonzero(
        max_gain_by_pos == np.repeat(max_gain_by_node, node_sizes)
    )
    split_pos = best_pos[np.searchsorted(best_pos, (node_ends - node_sizes)[nodes])]
    feature_idx = gains[:, split_pos].argmax(axis=0)
    return nodes, feature_idx, split_pos, left_sums[feature_idx, split_pos]


def make_leaf_nodes(leaf_values: np.ndarray) -> RegressionTree:
    count = len(leaf_values)
    return RegressionTree(
        np.full(count, LEAF, np.int32),
        np.zeros(count),
        *np.zeros((2, count), np.int32),
        leaf_values,
    )


def between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint, falling back to ``low`` where the midpoint rounds up to ``high``."""
    midpoint = (low + high) / 2
    return np.where(midpoint < high, midpoint, low)
