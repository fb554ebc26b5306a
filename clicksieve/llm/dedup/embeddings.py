"""Embedding near-duplicate detection using an exact cosine similarity self-join over a distributed cover tree.

The top level of the tree is a bounded set of landmarks. Each distinct vector is assigned to the region of its nearest
landmark, and a region pair is pruned if the covering radii rule out any match. Regions are split into shards of bounded
size, each with its own subtree. A task then runs a dual-tree traversal for each remaining shard pair.

Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions leave little to prune for any
exact method, in which case the cost is quadratic in the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    col,
    explode,
    expr,
    first,
    greatest,
    monotonically_increasing_id,
    size,
)

from clicksieve.llm.common.batches import ColumnBatch, derive_columns
from clicksieve.llm.common.columns import CONTENT_KEY_COLUMNS, content_key
from clicksieve.llm.common.components import (
    EDGES_PER_CHUNK,
    assign_component_ids,
    compute_star_edges,
)
from clicksieve.llm.common.joins import attach
from clicksieve.llm.dedup.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    pairwise_distances,
    build_tree_paths,
    traverse_dual_tree,
)
from clicksieve.session import create_small_df
from clicksieve.sources.scratch import materialize, materialize_narrow

VEC_ID = "vec_id"
EMBEDDING = "embedding"

MIN_COSINE = 0.9
MAX_LANDMARKS = 1_024

# Approximate cap on values per shard; a task holds two shards. Larger shards replicate each vector to fewer pairs.
SHARD_VALUES = 2**21
MIN_SHARD_ROWS = 1_024

_PARTIAL_RESULT_SCHEMA = "node bigint, parent bigint, links bigint"
_TILE_CELLS = 2**21
_MAX_TASKS = 100_000


def find_embedding_components(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` values is at least
    ``min_cosine``. ``n_links`` is the number of direct neighbours, ``component_id`` is the minimum ``vec_id`` in the
    connected component, and ``kept`` is true for rows with that id.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked. Vectors of different
    lengths are not compared. Duplicate rows are linked to each other. ``component_id`` is null only if all ids in the
    component are null. ``shard_rows`` overrides the shard size and does not affect the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("the cosine must lie between -1 and 1")
    keyed_df = embeddings.select(VEC_ID, EMBEDDING, *content_key(EMBEDDING))
    nodes = _deduplicate_vectors(keyed_df)
    edges = materialize_narrow(_find_similarity_edges(nodes, min_cosine, shard_rows))
    components = assign_component_ids(
        nodes, edges.filter("node != parent").select("node", "parent"), "least"
    )
    external_link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    enriched_df = attach(nodes.drop(EMBEDDING), components, ["node"]).join(
        external_link_counts, "node", "left"
    )
    node_stats = enriched_df.selectExpr(
        *CONTENT_KEY_COLUMNS,
        "coalesce(links, 0) + rows - 1 AS n_links",
        "coalesce(component_id, least) AS component_id",
    )
    result = attach(
        keyed_df.drop(EMBEDDING),
        materialize_narrow(node_stats.filter("n_links > 0")),
        CONTENT_KEY_COLUMNS,
    ).selectExpr(
        VEC_ID,
        "coalesce(n_links, 0) AS n_links",
        f"coalesce(component_id, {VEC_ID}) AS component_id",
    )
    return result.withColumn("kept", col(VEC_ID).eqNullSafe(col("component_id")))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct valid vector, with its row count (``rows``) and minimum id (``least``)."""
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max(EMBEDDING)), F.abs(array_min(EMBEDDING)))
    has_no_nulls = size(array_compact(EMBEDDING)) == size(EMBEDDING)
    valid_df = df.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
    distinct_df = valid_df.groupBy(*CONTENT_KEY_COLUMNS).agg(
        first(EMBEDDING).alias(EMBEDDING),
        F.min(VEC_ID).alias("least"),
        F.count("*").alias("rows"),
    )
    return materialize(
        distinct_df.withColumns(
            {"node": monotonically_increasing_id(), "length": size(EMBEDDING)}
        )
    )


def _find_similarity_edges(
    nodes: DataFrame, min_cosine: float, shard_rows: int | None
) -> DataFrame:
    """Return partial results per ``node``: a connected ``parent`` and the number of linked rows (``links``)."""
    spark = nodes.sparkSession
    edges = create_small_df(spark, [], _PARTIAL_RESULT_SCHEMA)
    for dim, num_nodes in sorted(
        nodes.groupBy("length").count().filter("count > 1").collect()
    ):
        # This shard size yields about two shard pairs per core.
        target_rows = max(
            num_nodes // math.isqrt(4 * spark.sparkContext.defaultParallelism),
            MIN_SHARD_ROWS,
        )
        rows_per_shard = shard_rows or min(target_rows, math.ceil(SHARD_VALUES / dim))
        index = _RegionIndex.of(
            nodes.filter(col("length") == dim),
            num_nodes,
            rows_per_shard,
            math.sqrt(2 - 2 * min_cosine),
        )
        shard_pairs = index.pair_shards(index.grow_shards()).groupBy("low", "high")
        edges = edges.union(
            shard_pairs.applyInArrow(
                lambda table: _find_shard_edges(table, min_cosine),
                _PARTIAL_RESULT_SCHEMA,
            )
        )
    return edges


@dataclass(frozen=True)
class _RegionIndex:
    """Top level of the cover tree.

    ``members`` holds the vectors with their ``region``, ``shards`` is the shard count per region, and ``touching`` is
    the adjacency matrix of region pairs that may contain a match.
    """

    members: DataFrame
    shards: np.ndarray
    touching: np.ndarray

    @classmethod
    def of(
        cls, nodes: DataFrame, num_nodes: int, shard_rows: int, max_distance: float
    ) -> _RegionIndex:
        # Region sizes are skewed, so oversample landmarks to keep most regions within one shard.
        sample_df = nodes.orderBy(*CONTENT_KEY_COLUMNS).limit(
            min(math.ceil(1.25 * num_nodes / shard_rows), MAX_LANDMARKS)
        )
        landmarks = _l2_normalize(
            _to_scaled_matrix(sample_df.select(EMBEDDING).toArrow()[0])
        )

        def find_nearest_landmark(vectors: pa.Array) -> ColumnBatch:
            distances = pairwise_distances(
                _l2_normalize(_to_scaled_matrix(vectors)), landmarks
            )
            return distances.argmin(axis=1), distances.min(axis=1)

        vectors_df = nodes.select(
            "node", "rows", EMBEDDING, col(EMBEDDING).alias("vector")
        )
        members = materialize(
            derive_columns(
                vectors_df, "vector", find_nearest_landmark, "region bigint, gap double"
            )
        )
        shard_counts = np.zeros(len(landmarks), int)
        radii = np.full(len(landmarks), -np.inf)
        for region, count, radius in (
            members.groupBy("region").agg(F.count("*"), F.max("gap")).collect()
        ):
            shard_counts[region], radii[region] = math.ceil(count / shard_rows), radius
        adjacency = (
            pairwise_distances(landmarks, landmarks)
            - np.add.outer(radii, radii)
            - DISTANCE_TOLERANCE
            <= max_distance
        )
        return cls(members, shard_counts, adjacency | adjacency.T)

    def grow_shards(self) -> DataFrame:
        """Build a cover tree per shard and return the members with their ``shard``, ``position`` and ``lineage``."""
        shard_expr = self._shard_no(
            "region", f"pmod(xxhash64(node), {self._shards_of('region')})"
        )
        sharded_df = self.members.drop("gap").withColumn("shard", expr(shard_expr))
        # Tree construction and traversal are compute-bound, so partition by shard count rather than data size.
        by_shard = sharded_df.repartition(
            min(2 * int(self.shards.sum()), _MAX_TASKS), "shard"
        ).groupBy("shard")
        return by_shard.applyInArrow(
            _build_shard_tree,
            f"{sharded_df.schema.toDDL()}, position bigint, lineage array<int>",
        )

    def pair_shards(self, trees_df: DataFrame) -> DataFrame:
        """Replicate each member once per shard pair (``low``, ``high``) that it belongs to."""
        neighbours = enumerate(map(np.flatnonzero, self.touching))
        neighbours_df = create_small_df(
            trees_df.sparkSession, neighbours, "region bigint, near array<int>"
        )
        other_shard = self._shard_no("other", "piece")
        pairs = (
            trees_df.join(broadcast(neighbours_df), "region")
            .withColumn("other", explode("near"))
            .withColumn(
                "piece", expr(f"explode(sequence(0, {self._shards_of('other')} - 1))")
            )
            .selectExpr(
                *trees_df.columns,
                f"least(shard, {other_shard}) AS low",
                f"greatest(shard, {other_shard}) AS high",
            )
        )
        return pairs.repartition(
            min(int(self.shards @ self.touching @ self.shards), _MAX_TASKS),
            "low",
            "high",
        )

    def _shards_of(self, region_col: str) -> str:
        return f"array({', '.join(map(str, self.shards))})[{region_col}]"

    def _shard_no(self, region_col: str, offset_expr: str) -> str:
        return f"{region_col} * {self.shards.max()}L + {offset_expr}"


def _build_shard_tree(table: pa.Table) -> pa.Table:
    """Build the cover tree for one shard, sorting first so that task retries are deterministic."""
    members = table.sort_by("node")
    paths = build_tree_paths(_l2_normalize(_to_scaled_matrix(members[EMBEDDING])))
    path_array = pa.ListArray.from_arrays(
        np.arange(0, paths.size + 1, paths.shape[1], np.int32), paths.ravel()
    )
    return members.append_column("position", [np.arange(len(members))]).append_column(
        "lineage", path_array
    )


def _find_shard_edges(table: pa.Table, min_cosine: float) -> pa.Table:
    """Find similarity edges between two shards, or within a single shard, by dual-tree traversal."""
    low, high = table["low"][0], table["high"][0]
    sides = [
        table.filter(pc.equal(table["shard"], shard)).sort_by("position")
        for shard in dict.fromkeys((low, high))
    ]
    accumulator = _EdgeAccumulator(pa.concat_tables(sides))
    if all(side.num_rows for side in sides):
        vectors = [_to_scaled_matrix(side[EMBEDDING]) for side in sides]
        trees = [
            CoverTree.of(_l2_normalize(matrix), _rows(side["lineage"]))
            for matrix, side in zip(vectors, sides)
        ]
        offset = table.num_rows - sides[-1].num_rows
        for left, right, all_match in traverse_dual_tree(
            trees[0], trees[-1], math.sqrt(2 - 2 * min_cosine)
        ):
            if all_match:
                accumulator.add_all(left, right + offset)
                continue
            for left_idx, right_idx in _find_similar_pairs(
                vectors[0][left], vectors[-1][right], min_cosine
            ):
                accumulator.add_pairs(left[left_idx], right[right_idx] + offset)
    return accumulator.result(both_ways=low == high)


class _EdgeAccumulator:
    """Counts links per node, retaining only enough edges to preserve the connected components."""

    def __init__(self, nodes: pa.Table):
        self._nodes = nodes["node"].to_numpy()
        self._rows = nodes["rows"].to_numpy()
        self._links = np.zeros(len(nodes), np.int64)
        self._self_linked = np.zeros(len(nodes), bool)
        self._pairs = [(np.zeros(0, np.intp), np.zeros(0, np.intp))]
        self._held = 0

    def add_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self._links, left, self._rows[right])
        np.add.at(self._links, right, self._rows[left])
        self._self_linked[left[left == right]] = True
        self._connect(left, right)

    def add_all(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link every node in ``left`` to every node in ``right`` in O(len(left) + len(right)) time."""
        self._links[left] += self._rows[right].sum()
        self._links[right] += self._rows[left].sum()
        self._self_linked[np.intersect1d(left, right, assume_unique=True)] = True
        members = np.append(left, right)
        self._connect(members, np.full(len(members), left[0]))

    def result(self, both_ways: bool) -> pa.Table:
        """Return the parent and link count of each linked node.

        Set ``both_ways`` for a self-join, which visits each pair twice and also pairs each point with itself.
        """
        links = (
            self._links // 2 - self._rows * self._self_linked
            if both_ways
            else self._links
        )
        parents = np.arange(len(links))
        children, roots = self._stars()
        parents[children] = roots
        return pa.table(
            {"node": self._nodes, "parent": self._nodes[parents], "links": links}
        ).filter(links > 0)

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        self._pairs.append((left, right))
        self._held += len(left)
        if self._held > EDGES_PER_CHUNK:
            self._pairs, self._held = [self._stars()], 0

    def _stars(self) -> tuple[np.ndarray, np.ndarray]:
        return compute_star_edges(*map(np.concatenate, zip(*self._pairs)))


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs with a cosine similarity of at least ``min_cosine``.

    A float32 prefilter drops only pairs clearly below the threshold; the rest are verified in float64.
    """
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    left_f32 = _l2_normalize(left).astype(np.float32)
    right_f32 = _l2_normalize(right).astype(np.float32)
    prefilter_threshold = min_cosine - (left.shape[1] + 4) * np.finfo(np.float32).eps
    tile_rows = max(1, _TILE_CELLS // len(right))
    for start in range(0, len(left), tile_rows):
        is_candidate = (
            left_f32[start : start + tile_rows] @ right_f32.T >= prefilter_threshold
        )
        left_idx = np.flatnonzero(is_candidate.any(axis=1))
        right_idx = np.flatnonzero(is_candidate[left_idx].any(axis=0))
        left_idx = left_idx + start
        cosines = (
            left[left_idx]
            @ right[right_idx].T
            / np.outer(left_norms[left_idx], right_norms[right_idx])
        )
        matches = np.nonzero(cosines >= min_cosine)
        yield left_idx[matches[0]], right_idx[matches[1]]


def _rows(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squaring."""
    values = _rows(vectors).astype(float)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
