"""Distributed connected components that never require a whole component to fit in one task.

Iterations alternate the small-star and large-star steps of Kiveris et al. (2014). The small-star step runs union-find
over each task's edges, so most graphs converge in two or three iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from clicksieve.llm.common.batches import ColumnBatch, coalesce_batches, map_batches
from clicksieve.llm.common.joins import attach
from clicksieve.operators.lookup import FREQUENCY, LookupTable
from clicksieve.sources.scratch import materialize_narrow

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_CHUNK = 1_000_000


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node of its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``parent``) edges to one row per node, with its component's minimum node as ``parent``.

    Root nodes have no row of their own.
    """
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions(
            "node", "parent"
        )
        forest = materialize_narrow(
            map_batches(partitioned_edges, _compute_star_edges_by_chunk, EDGE_SCHEMA)
        )
        unconverged = LookupTable.store(_find_unconverged_nodes(forest), ["parent"])
        if not unconverged.size:
            return forest
        edges = unconverged.attach(forest).select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, value_column: str
) -> DataFrame:
    """Return the ``component_id`` and ``leader`` of each ``node`` that is connected to another node.

    ``nodes`` must have one row per node. ``component_id`` is the component's minimum ``value_column``, with nulls
    sorted last. ``leader`` is the node with that value, with ties going to the smallest node.
    """
    roots = find_component_roots(edges)
    members = attach(nodes.select("node", value_column), roots, ["node"]).withColumn(
        "parent", coalesce("parent", "node")
    )
    min_member = F.min(struct(col(value_column).isNull(), value_column, "node"))
    leaders = members.groupBy("parent").agg(
        min_member.alias("least"), count("*").alias(FREQUENCY)
    )
    multi_node_components = leaders.filter(col(FREQUENCY) > 1).select(
        "parent",
        col("least")[value_column].alias("component_id"),
        col("least.node").alias("leader"),
        FREQUENCY,
    )
    lookup = LookupTable.store(multi_node_components, ["parent"])
    with_roots = roots.unionByName(
        lookup.table.select(col("parent").alias("node"), "parent")
    )
    return materialize_narrow(lookup.attach(with_roots).drop("parent"))


def _compute_star_edges_by_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    return (
        compute_star_edges(*edges)
        for edges in coalesce_batches(batches, EDGES_PER_CHUNK)
    )


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children, along with their minimum parent."""
    endpoints = forest.selectExpr(
        "stack(2, node, parent, parent, bigint(null)) AS (parent, grandparent)"
    )
    node_stats = endpoints.groupBy("parent").agg(
        F.min("grandparent").alias("grandparent"),
        count("grandparent").alias("parents"),
        count_if(col("grandparent").isNull()).alias(FREQUENCY),
    )
    return node_stats.filter(f"parents > 1 OR parents = 1 AND {FREQUENCY} > 0").drop(
        "parents"
    )
