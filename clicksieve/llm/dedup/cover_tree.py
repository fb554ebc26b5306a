"""Cover trees (Beygelzimer et al., 2006) over unit vectors, with dual-tree traversal for all-pairs range search.

Distances are Euclidean: unit vectors at distance d have cosine similarity ``1 - d * d / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Smaller subtrees are not worth a separate bound check, so their points become leaves of the parent node.
MIN_NODE_POINTS = 32

# Safety margin for distance bounds, well above the floating-point error of a distance.
DISTANCE_TOLERANCE = 1e-6

LEAF = -1

_CANDIDATES_PER_STEP = 128


@dataclass(frozen=True)
class Node:
    """A node whose ``points`` all lie within ``radius`` of ``centre``. Each point is in ``leaves`` or in a child."""

    centre: int
    radius: float
    points: np.ndarray
    leaves: np.ndarray
    children: tuple[Node, ...]


@dataclass(frozen=True)
class CoverTree:
    """A tree where each level covers its parent's points with balls of half the radius, one sharing the parent's centre."""

    vectors: np.ndarray
    root: Node

    @classmethod
    def of(cls, vectors: np.ndarray, paths: np.ndarray) -> CoverTree:
        """Build a tree from the output of ``build_tree_paths``, in time proportional to the size of ``paths``."""

        def build_node(points: np.ndarray, level: int) -> Node:
            centre = paths[points[0], level]
            child_centres = paths[points, level + 1]
            radius = float(pairwise_distances(vectors[points], vectors[[centre]]).max())
            children = tuple(
                build_node(ball, level + 1)
                for ball in _group_by_centre(points, child_centres)
            )
            return Node(centre, radius, points, points[child_centres == LEAF], children)

        return cls(vectors, build_node(np.arange(len(vectors)), 0))


class Block(NamedTuple):
    """Candidate points from two trees. If ``certain``, all pairs are within range; otherwise they must be checked."""

    left: np.ndarray
    right: np.ndarray
    certain: bool


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def build_tree_paths(
    vectors: np.ndarray, min_node_points: int = MIN_NODE_POINTS
) -> np.ndarray:
    """Return a cover tree as one row per point: the node centres on its path from the root, padded with ``LEAF``."""
    levels = [np.zeros(len(vectors), np.int32)]
    balls = [np.arange(len(vectors))]
    while balls:
        centres = np.full(len(vectors), LEAF, np.int32)
        for ball in balls:
            points = ball[np.argsort(ball != levels[-1][ball], kind="stable")]
            radius = pairwise_distances(vectors[points], vectors[points[:1]]).max()
            if len(points) > min_node_points and radius > DISTANCE_TOLERANCE:
                # Skip levels at which a single ball would cover all points.
                assignments = _assign_greedy_centres(
                    vectors[points],
                    2 ** np.ceil(np.log2(radius) - 1 - DISTANCE_TOLERANCE),
                )
                sizes = np.bincount(assignments)[assignments]
                centres[points] = np.where(
                    (sizes >= min_node_points) & (sizes < len(points)),
                    points[assignments],
                    LEAF,
                )
        levels.append(centres)
        balls = _group_by_centre(np.arange(len(vectors)), centres)
    return np.column_stack(levels)


def traverse_dual_tree(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[Block]:
    """Yield disjoint blocks that together contain every pair of points within ``max_distance``.

    A node pair is pruned if its lower distance bound exceeds ``max_distance``, and accepted in full if its upper
    bound does not.
    """

    def visit(
        left_nodes: tuple[Node, ...], right_nodes: tuple[Node, ...]
    ) -> Iterator[Block]:
        if not left_nodes or not right_nodes:
            return
        distances = pairwise_distances(
            left.vectors[[node.centre for node in left_nodes]],
            right.vectors[[node.centre for node in right_nodes]],
        )
        radius_sums = (
            np.add.outer(
                [node.radius for node in left_nodes],
                [node.radius for node in right_nodes],
            )
            + DISTANCE_TOLERANCE
        )
        for row, column in np.argwhere(distances - radius_sums <= max_distance):
            left_node = left_nodes[row]
            right_node = right_nodes[column]
            if distances[row, column] + radius_sums[row, column] <= max_distance:
                yield Block(left_node.points, right_node.points, True)
                continue
            yield from _traverse_leaves(
                left.vectors,
                left_node.leaves,
                right.vectors,
                (right_node,),
                max_distance,
            )
            for block in _traverse_leaves(
                right.vectors,
                right_node.leaves,
                left.vectors,
                left_node.children,
                max_distance,
            ):
                yield Block(block.right, block.left, block.certain)
            yield from visit(left_node.children, right_node.children)

    return visit((left.root,), (right.root,))


def _traverse_leaves(
    leaf_vectors: np.ndarray,
    leaves: np.ndarray,
    node_vectors: np.ndarray,
    nodes: tuple[Node, ...],
    max_distance: float,
) -> Iterator[Block]:
    """Continue the traversal by comparing one tree's leaves, which have radius 0, against the other tree's nodes."""
    if not len(leaves) or not nodes:
        return
    for node, distances in zip(
        nodes,
        pairwise_distances(
            node_vectors[[node.centre for node in nodes]], leaf_vectors[leaves]
        ),
    ):
        is_accepted = distances + node.radius + DISTANCE_TOLERANCE <= max_distance
        candidates = leaves[
            (distances - node.radius - DISTANCE_TOLERANCE <= max_distance)
            & ~is_accepted
        ]
        if is_accepted.any():
            yield Block(leaves[is_accepted], node.points, True)
        if len(candidates) and len(node.leaves):
            yield Block(candidates, node.leaves, False)
        yield from _traverse_leaves(
            leaf_vectors, candidates, node_vectors, node.children, max_distance
        )


def _group_by_centre(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Group the non-leaf points by centre."""
    non_leaf = np.flatnonzero(centres != LEAF)
    non_leaf = non_leaf[np.argsort(centres[non_leaf], kind="stable")]
    return (
        np.split(points[non_leaf], np.flatnonzero(np.diff(centres[non_leaf])) + 1)
        if len(non_leaf)
        else []
    )


def _assign_greedy_centres(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each vector to a centre within ``radius``. Centres are chosen greedily and are more than ``radius`` apart."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(vectors))
    uncovered = np.arange(len(vectors))
    while len(uncovered):
        candidates = uncovered[:_CANDIDATES_PER_STEP]
        conflicts = np.tril(
            vectors[candidates] @ vectors[candidates].T >= min_cosine, -1
        )
        is_centre = ~conflicts.any(axis=1)
        for index in np.flatnonzero(~is_centre):
            is_centre[index] = not (conflicts[index] & is_centre).any()
        centres = candidates[is_centre]
        remaining = np.append(candidates[~is_centre], uncovered[_CANDIDATES_PER_STEP:])
        within_radius = vectors[remaining] @ vectors[centres].T >= min_cosine
        is_covered = within_radius.any(axis=1)
        assignments[remaining[is_covered]] = centres[
            within_radius[is_covered].argmax(axis=1)
        ]
        uncovered = remaining[~is_covered]
    return assignments
