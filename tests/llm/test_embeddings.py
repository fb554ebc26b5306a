"""Tests for cover trees and embedding near-deduplication, using brute force as the reference."""

from collections import Counter

import numpy as np
import pytest

from clicksieve.llm import queries, queries_sql
from clicksieve.llm.dedup.cover_tree import (
    CoverTree,
    pairwise_distances,
    build_tree_paths,
    traverse_dual_tree,
)
from clicksieve.llm.dedup.embeddings import find_embedding_components
from clicksieve.session import create_small_df
from tests.helpers import assert_tables_equal, count_rows, run_duckdb_sql
from tests.llm.corpora import (
    find_connected_components,
    get_min_component_ids,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(
    num_vectors: int, dimensions: int, seed: int = 0
) -> np.ndarray:
    """Generate unit vectors: a third in one dense cluster, and the rest in looser clusters or as outliers."""
    rng = np.random.default_rng(seed)
    cluster_ids = np.where(
        np.arange(num_vectors) % 3, rng.integers(1, 12, num_vectors), 0
    )
    noise_scale = np.array([0.01, 0.05, 0.1, 0.2, 0.3, 0.3, 0.4, 0.4, 0.5, 1, 5, 5])[
        cluster_ids, None
    ]
    vectors = rng.normal(size=(12, dimensions))[cluster_ids] + noise_scale * rng.normal(
        size=(num_vectors, dimensions)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_cover_tree(vectors: np.ndarray, min_node_points: int) -> CoverTree:
    return CoverTree.of(vectors, build_tree_paths(vectors, min_node_points))


def brute_force_dedup(rows, min_cosine: float = 0.9) -> Counter:
    ids, vectors = zip(*rows)
    adjacency = np.zeros((len(rows), len(rows)), bool)
    valid_indices = [
        i
        for i, vector in enumerate(vectors)
        if vector and np.isfinite(np.array(vector, float)).all() and any(vector)
    ]
    for dimensions in {len(vectors[i]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(vectors[i]) == dimensions]
        matrix = np.array([vectors[i] for i in indices], np.longdouble)
        norms = np.sqrt((matrix**2).sum(axis=1))
        adjacency[np.ix_(indices, indices)] = (
            matrix @ matrix.T / np.outer(norms, norms)
        ).astype(float) >= min_cosine
    np.fill_diagonal(adjacency, False)
    min_ids = get_min_component_ids(
        ids, find_connected_components(len(rows), np.argwhere(np.triu(adjacency)))
    )
    return Counter(
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, adjacency.sum(axis=1), min_ids)
    )


def test_cover_tree_satisfies_nesting_covering_and_radius_invariants():
    tree = build_cover_tree(make_clustered_vectors(1_500, 6), min_node_points=4)
    level_nodes, depth = [tree.root], 0
    while level_nodes := [child for node in level_nodes for child in node.children]:
        depth += 1
        for node in level_nodes:
            assert (
                pairwise_distances(
                    tree.vectors[node.points], tree.vectors[[node.centre]]
                ).max()
                <= node.radius + 1e-7
            )
            assert node.radius <= 2 / 2**depth + 1e-7
            subtree_points = np.concatenate(
                [node.leaves, *(child.points for child in node.children)]
            )
            assert sorted(subtree_points) == sorted(node.points)
            assert node.centre in node.leaves or node.centre in [
                child.centre for child in node.children
            ]
    assert depth >= 4


def test_dual_tree_traversal_prunes_most_pairs_without_missing_neighbours():
    vectors = make_clustered_vectors(3_000, 6)
    left = build_cover_tree(vectors[:1_500], 8)
    right = build_cover_tree(vectors[1_500:], 8)
    within_radius = pairwise_distances(left.vectors, right.vectors) <= 0.3
    visit_counts = np.zeros(within_radius.shape, int)
    num_comparisons = 0
    for block in traverse_dual_tree(left, right, 0.3):
        visit_counts[np.ix_(block.left, block.right)] += 1
        num_comparisons += len(block.left) * len(block.right) * (not block.certain)
        assert not block.certain or within_radius[np.ix_(block.left, block.right)].all()
    assert (
        visit_counts.max() == 1
        and visit_counts[within_radius].all()
        and num_comparisons < 0.15 * within_radius.size
    )


@pytest.mark.parametrize(
    ("dimensions", "shard_rows", "min_cosine"),
    [(4, 100, 0.99), (32, 250, 0.9), (32, 5_000, 0.9)],
)
def test_components_match_brute_force_for_any_shard_size(
    spark, as_if_large, dimensions, shard_rows, min_cosine
):
    vectors = make_clustered_vectors(900, dimensions).tolist()
    rows = list(enumerate(vectors + vectors[:50] + vectors[1:2] * 200))
    components_df = find_embedding_components(
        create_small_df(spark, rows, SCHEMA), min_cosine, shard_rows
    )
    assert count_rows(components_df) == brute_force_dedup(rows, min_cosine)


def test_edge_case_vectors_match_brute_force(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    extreme = [[1e300, 1e300], [1e-300, 1e-300], [-1.0, -1.0], [1.0, 1.0, 0.0], [5.0]]
    near_threshold = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [9.0, -3.0, -3.0, -1.000001],
    ]
    rows = [
        *enumerate(invalid * 2 + extreme + near_threshold),
        *[(50, [3.0, -1.0])] * 2,
        (None, [3.0, -1.1]),
    ]
    rows += [(None, None), (None, [-5.0])]
    assert count_rows(
        find_embedding_components(
            with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
        )
    ) == brute_force_dedup(rows)


def test_empty_input_returns_empty_output(spark):
    assert find_embedding_components(create_small_df(spark, [], SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_sql(queries_sql.EMBEDDING_DEDUP_SQL, data_dir)
    assert_tables_equal(queries.embedding_dedup(spark, data_dir).toArrow(), expected)
