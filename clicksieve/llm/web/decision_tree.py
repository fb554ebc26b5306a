"""A small classification tree (CART) held in arrays, so that tasks can apply it beside their parsing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class DecisionTree:
    """Node n sends a row to ``lower[n]`` if ``feature[n]`` is at most ``threshold[n]``, else to the node after that."""

    feature: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_leaf_rows: int,
        leaf_cost: float = 0.0,
    ) -> DecisionTree:
        """Grow the tree by Gini impurity, and prune what does not save more than ``leaf_cost`` errors per leaf.

        The order of the rows does not matter. Without any, the tree always says no.
        """
        nodes, members = [], [(np.arange(len(labels)), 0)]
        for rows, depth in members:
            split = (
                _find_best_split(features[rows], labels[rows], min_leaf_rows)
                if depth < max_depth
                else None
            )
            feature, threshold = split or (LEAF, 0.0)
            nodes.append(
                (
                    feature,
                    threshold,
                    len(members),
                    labels[rows].sum() / max(len(rows), 1),
                )
            )
            if split:
                goes_lower = features[rows, feature] <= threshold
                members += [
                    (rows[goes_lower], depth + 1),
                    (rows[~goes_lower], depth + 1),
                ]
        feature, threshold, lower, share = map(np.array, zip(*nodes))
        costs = (
            np.minimum(share, 1 - share) * [len(rows) for rows, _ in members]
            + leaf_cost
        )
        for node in np.flatnonzero(feature != LEAF)[::-1]:
            if (if_split := costs[lower[node]] + costs[lower[node] + 1]) < costs[
                node
            ] - 1e-9:
                costs[node] = if_split
            else:
                feature[node] = LEAF
        return cls(feature, threshold, lower, share)

    def predict(self, features: np.ndarray) -> np.ndarray:
        at = np.zeros(len(features), np.intp)
        while len(rows := np.flatnonzero(self.feature[at] != LEAF)):
            nodes = at[rows]
            at[rows] = self.lower[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return self.share[at] > 0.5


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf_rows: int
) -> tuple[int, float] | None:
    size, positives = len(labels), labels.sum()
    if positives in (0, size):
        return None
    best = None
    least = _gini_impurity(positives, size)
    below = np.arange(1, size)
    for feature, column in enumerate(features.T):
        order = np.argsort(column)
        values = column[order]
        hits = np.cumsum(labels[order])[:-1]
        allowed = (values[:-1] < values[1:]) & (
            np.minimum(below, size - below) >= min_leaf_rows
        )
        impurity = np.where(
            allowed,
            _gini_impurity(hits, below)
            + _gini_impurity(positives - hits, size - below),
            np.inf,
        )
        cut = impurity.argmin()
        if impurity[cut] < least - 1e-9:
            best = (feature, (values[cut] + values[cut + 1]) / 2)
            least = impurity[cut]
    return best


def _gini_impurity(positives, size):
    return positives * (size - positives) / size
