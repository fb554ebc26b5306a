"""Deep decision trees and random forests, with training parallelised across the cluster by tree.

Spark ML shuffles and scans a full histogram for every node, even one with only two rows, and a fully grown forest
has millions of nodes. Fitting whole trees within a task keeps the cost of a node proportional to its row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode, sequence

from clicksieve.models.base import with_prediction
from clicksieve.models.boosting import trees_from_table
from clicksieve.models.newton_trees import LEAF, TREE_SCHEMA, RegressionTree
from clicksieve.models.training_set import EXAMPLE_ID, WEIGHT, TrainingSet
from clicksieve.models.tree_sums import to_column_matrix, tree_score, sum_tree_outputs
from clicksieve.schema import LABEL
from clicksieve.sources.shipping import ship_library


@dataclass(frozen=True)
class BaggedModel:
    """A bagged tree ensemble that scores a row as the mean download rate of the leaves it reaches."""

    features: tuple[str, ...]
    trees: tuple[RegressionTree, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        num_trees = len(self.trees)
        return with_prediction(
            df,
            tree_score(
                df.sparkSession,
                self.trees,
                self.features,
                lambda sums: sums / num_trees,
            ),
        )


def predict_with_models(models: Sequence[BaggedModel], df: DataFrame) -> DataFrame:
    """Return every model's ``predict`` output, tagged with a zero-based ``model_no``, in a single pass over ``df``."""
    if len({model.features for model in models}) != 1:
        raise ValueError("forests that predict together need the same features")
    sums = sum_tree_outputs(
        df.sparkSession, [model.trees for model in models], models[0].features
    )
    exploded_df = df.withColumn("_sums", sums).select(
        *df.columns, posexplode("_sums").alias("model_no", "_sum")
    )
    num_trees = lit([len(model.trees) for model in models])[col("model_no")]
    return with_prediction(exploded_df, col("_sum") / num_trees).drop("_sum")


def fit_forest(
    training: TrainingSet, num_trees: int, max_depth: int, max_bins: int, seed: int
) -> BaggedModel:
    """Fit each tree on its own bootstrap sample, independent of the task count. The examples must fit in one task."""

    def fit_tree(
        tree_no: int,
        binned: np.ndarray,
        bin_edges: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> RegressionTree:
        rng = np.random.default_rng([seed % 2**64, tree_no])
        # An example of weight n represents n rows, and n Poisson(1) samples sum to one Poisson(n) sample.
        return fit_gini_tree(
            binned, bin_edges, labels, rng.poisson(weights), max_depth, rng
        )

    return _fit_trees_in_parallel(training, num_trees, max_bins, fit_tree)


def fit_single_tree(
    training: TrainingSet, max_depth: int, max_bins: int
) -> BaggedModel:
    """Fit one unpruned tree on all rows and features. The examples must fit in one task."""

    def fit_tree(
        _: int,
        binned: np.ndarray,
        bin_edges: list[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> RegressionTree:
        def select_all_features(num_nodes: int) -> np.ndarray:
            return np.indices((len(binned), num_nodes))[0]

        return _grow_tree_levelwise(
            binned,
            bin_edges,
            labels,
            weights,
            max_depth,
            select_all_features,
            _variance_gains,
        )

    return _fit_trees_in_parallel(training, 1, max_bins, fit_tree)


def _fit_trees_in_parallel(
    training: TrainingSet,
    num_trees: int,
    max_bins: int,
    fit_tree: Callable[..., RegressionTree],
) -> BaggedModel:
    spark = training.examples.sparkSession
    features = training.features
    num_tasks = min(num_trees, spark.sparkContext.defaultParallelism)
    ship_library(spark)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by(EXAMPLE_ID)
        labels, weights = to_column_matrix([table[LABEL], table[WEIGHT]]).astype(
            np.int64
        )
        bin_edges = [
            compute_quantile_thresholds(table[name].to_numpy(), weights, max_bins)
            for name in features
        ]
        binned = np.array(
            [
                edges.searchsorted(table[name])
                for edges, name in zip(bin_edges, features)
            ],
            np.int32,
        )
        for tree_no in range(table["_task"][0].as_py(), num_trees, num_tasks):
            tree = fit_tree(tree_no, binned, bin_edges, labels, weights)
            yield pa.record_batch(
                [[field] for field in (tree_no, *tree)],
                ["tree_no", *RegressionTree._fields],
            )

    task_id = explode(sequence(lit(0), lit(num_tasks - 1))).alias("_task")
    replicated_df = training.examples.select(
        task_id, EXAMPLE_ID, *features, LABEL, WEIGHT
    ).repartitionById(num_tasks, "_task")
    tree_table = replicated_df.mapInArrow(
        fit_partition, f"tree_no bigint, {TREE_SCHEMA}"
    ).toArrow()
    return BaggedModel(features, tuple(trees_from_table(tree_table.sort_by("tree_no"))))


def compute_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, limited to ``max_bins`` equal-frequency bins if needed."""
    distinct, inverse = np.unique(values.astype(float), return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    nearest_idx = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        cum_weights[-1] * np.arange(1, max_bins) / max_bins,
        "right",
    )
    # Shift duplicate quantiles of a frequent value to the following values, so that no bin is wasted.
    unique_idx = np.maximum.accumulate(
        nearest_idx - np.arange(max_bins - 1)
    ) + np.arange(max_bins - 1)
    return midpoints[unique_idx[unique_idx < len(midpoints)]]


def fit_gini_tree(
    binned: np.ndarray,
    bin_edges: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> RegressionTree:
    """Grow a tree level by level while splits reduce Gini impurity, sampling sqrt(features) candidates per node."""

    def sample_features(num_nodes: int) -> np.ndarray:
        return (
            rng.random((num_nodes, len(binned)))
            .argsort()
            .T[: math.ceil(math.sqrt(len(binned)))]
        )

    return prune_redundant_leaves(
        _grow_tree_levelwise(
            binned, bin_edges, labels, weights, max_depth, sample_features, _gini_gains
        )
    )


def _grow_tree_levelwise(
    binned: np.ndarray,
    bin_edges: Sequence[np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    select_features: Callable[[int], np.ndarray],
    gain_fn: Callable[..., np.ndarray],
) -> RegressionTree:
    """Grow a tree breadth-first, breaking ties in favour of the first split.

    ``select_features`` returns one column of candidate features for each node of a level.
    """
    row_idx = np.flatnonzero(weights)
    node_idx = np.zeros(len(row_idx), np.int64)
    levels = []
    num_nodes = 1
    next_node = 1
    thresholds = np.concatenate(bin_edges)
    edge_offsets = np.cumsum([0, *map(len, bin_edges)])
    while num_nodes:
        row_weights = weights.take(row_idx)
        row_labels = labels.take(row_idx)
        sizes = np.bincount(node_idx, row_weights, num_nodes)
        hits = np.bincount(node_idx, row_weights * row_labels, num_nodes)
        download_rates = hits / np.maximum(sizes, 1)
        level = RegressionTree(
            np.full(num_nodes, LEAF, np.int32),
            np.zeros(num_nodes),
            *np.zeros((2, num_nodes), np.int32),
            download_rates,
        )
        levels.append(level)
        if len(levels) > max_depth or not len(row_idx):
            break
        gains, (features, split_bins), payloads = (
            np.zeros(num_nodes),
            np.zeros((2, num_nodes), int),
            2 * row_weights + row_labels,
        )
        for candidates in select_features(num_nodes):
            bins = binned.take((candidates * binned.shape[1]).take(node_idx) + row_idx)
            nodes, candidate_bins, candidate_gains = _find_best_split_bins(
                node_idx, bins, payloads, sizes, hits, gain_fn
            )
            is_better = candidate_gains > gains[nodes]
            nodes = nodes[is_better]
            gains[nodes], features[nodes], split_bins[nodes] = (
                candidate_gains[is_better],
                candidates[nodes],
                candidate_bins[is_better],
            )
        nodes = np.flatnonzero(gains)
        child_offsets = 2 * np.cumsum(gains > 0) - 2
        level.feature[nodes] = features[nodes]
        level.threshold[nodes] = thresholds[
            edge_offsets[features[nodes]] + split_bins[nodes]
        ]
        level.lower[nodes], level.upper[nodes] = (
            next_node + child_offsets[nodes],
            next_node + child_offsets[nodes] + 1,
        )
        num_nodes = 2 * len(nodes)
        next_node = next_node + 2 * len(nodes)
        active_idx = np.flatnonzero((gains > 0).take(node_idx))
        row_idx = row_idx.take(active_idx)
        node_idx = node_idx.take(active_idx)
        node_idx = child_offsets.take(node_idx) + (
            binned.take((features * binned.shape[1]).take(node_idx) + row_idx)
            > split_bins.take(node_idx)
        )
    return RegressionTree(*map(np.concatenate, zip(*levels)))


def _find_best_split_bins(
    node_idx: np.ndarray,
    bins: np.ndarray,
    payloads: np.ndarray,
    sizes: np.ndarray,
    hits: np.ndarray,
    gain_fn: Callable,
) -> tuple[np.ndarray, ...]:
    """Return the nodes whose rows span multiple bins, with the last left-side bin and gain of each one's best split.

    A row's payload is ``2 * weight + label``. Node, bin and payload are bit-packed into one integer, so a plain sort
    groups the rows by node and bin.
    """
    bin_bits = int(bins.max()).bit_length()
    payload_bits = int(payloads.max()).bit_length()
    packed = np.sort((node_idx << bin_bits | bins) << payload_bits | payloads)
    group_keys = packed >> payload_bits
    weights = (packed & (2**payload_bits - 1)) >> 1
    group_ends = np.flatnonzero(group_keys[:-1] != group_keys[1:])
    group_ends = group_ends[
        group_keys[group_ends] >> bin_bits == group_keys[group_ends + 1] >> bin_bits
    ]
    nodes = group_keys[group_ends] >> bin_bits
    lower_sizes = np.cumsum(weights)[group_ends] - (np.cumsum(sizes) - sizes)[nodes]
    lower_hits = (
        np.cumsum(weights * (packed & 1))[group_ends] - (np.cumsum(hits) - hits)[nodes]
    )
    gains = gain_fn(sizes[nodes], hits[nodes], lower_sizes, lower_hits)
    max_gains = np.zeros(len(sizes))
    np.maximum.at(max_gains, nodes, gains)
    best_idx = np.flatnonzero(gains == max_gains[nodes])
    best_idx = best_idx[np.diff(nodes[best_idx], prepend=-1) > 0]
    return (
        nodes[best_idx],
        group_keys[group_ends[best_idx]] & (2**bin_bits - 1),
        gains[best_idx],
    )


def _gini_gains(
    sizes: np.ndarray, hits: np.ndarray, lower_sizes: np.ndarray, lower_hits: np.ndarray
) -> np.ndarray:
    """Return the decrease in Gini impurity, up to a factor that is constant across a node's splits."""
    return (lower_hits * sizes - hits * lower_sizes) ** 2 / (
        lower_sizes * (sizes - lower_sizes)
    )


def _variance_gains(
    sizes: np.ndarray, hits: np.ndarray, lower_sizes: np.ndarray, lower_hits: np.ndarray
) -> np.ndarray:
    """Return half the decrease in Gini impurity, rounded like Spark ML's regression tree so ties break identically."""

    def weighted_impurity(node_sizes: np.ndarray, node_hits: np.ndarray) -> np.ndarray:
        return (
            node_sizes / sizes * ((node_hits - node_hits**2 / node_sizes) / node_sizes)
        )

    return (
        weighted_impurity(sizes, hits)
        - weighted_impurity(lower_sizes, lower_hits)
        - weighted_impurity(sizes - lower_sizes, hits - lower_hits)
    )


def prune_redundant_leaves(tree: RegressionTree) -> RegressionTree:
    """Merge sibling leaves that predict the same class, as Spark ML's random forest does."""
    feature = tree.feature.copy()
    keep_mask = np.ones(len(tree.feature), bool)
    predictions = tree.step > 0.5
    candidates = np.flatnonzero(
        (feature != LEAF) & (predictions[tree.lower] == predictions[tree.upper])
    )
    while (
        is_prunable := (feature[tree.lower[candidates]] == LEAF)
        & (feature[tree.upper[candidates]] == LEAF)
    ).any():
        merged = candidates[is_prunable]
        candidates = candidates[~is_prunable]
        feature[merged] = LEAF
        keep_mask[tree.lower[merged]] = keep_mask[tree.upper[merged]] = False
    new_ids = np.cumsum(keep_mask, dtype=np.int32) - 1
    fields = (
        feature,
        tree.threshold,
        new_ids[tree.lower],
        new_ids[tree.upper],
        tree.step,
    )
    return RegressionTree(*(field[keep_mask] for field in fields))
