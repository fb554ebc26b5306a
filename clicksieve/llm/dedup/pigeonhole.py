"""Hamming search planning based on the generalised pigeonhole principle (Qin et al., 2018).

The 64 bits are split into m partitions, each with a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` then differ by at most the threshold in some partition.
Thresholds are chosen per fingerprint, so each can skip (-1) the partitions that would yield too many candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BITS = 64

# Candidate counts are precomputed for blocks of at most this many bits.
BLOCK_BITS = 12

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 50

BitPositions = tuple[int, ...]


def bits_to_mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def partition_count(size: int, distance: int) -> int:
    """Return the lowest-cost partition count for ``size`` uniformly distributed fingerprints.

    Larger corpora favour fewer, wider partitions.
    """

    def estimate_cost(count: int) -> float:
        width = BITS // count
        thresholds = [(distance - i) // count for i in range(count)]
        return sum(_hamming_ball_size(width, threshold) for threshold in thresholds) * (
            PROBE_COST + size / 2**width
        )

    return min(range(distance + 1, 0, -1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, size: int, count: int
) -> list[BitPositions]:
    """Greedily group correlated bits into ``count`` partitions of nearly equal width.

    ``cooccurrence[i, j]`` is the number of the ``size`` fingerprints that have both bits set. Grouping concentrates
    data skew in a few partitions, which can then be avoided with low thresholds.
    """
    means = np.diag(cooccurrence) / size
    covariance = cooccurrence / size - np.outer(means, means)
    std_products = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)).clip(0))
    # Treat constant bits as perfectly correlated, since they are just as predictable.
    correlation = np.divide(
        np.abs(covariance),
        std_products,
        out=np.ones_like(std_products),
        where=std_products > 1e-12,
    )
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(count, 0, -1):
        selected = []
        for _ in range(math.ceil(len(unassigned) / remaining)):
            selected.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, selected or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(tuple(selected))
    return partitions


def split_into_blocks(partition: BitPositions) -> list[BitPositions]:
    blocks = np.array_split(partition, math.ceil(len(partition) / BLOCK_BITS))
    return [tuple(block.tolist()) for block in blocks]


def extract_block_values(fingerprints: np.ndarray, block: BitPositions) -> np.ndarray:
    """Extract the bits in ``block`` from each fingerprint and pack them into a small integer."""
    return sum(
        ((fingerprints >> np.uint64(bit)) & np.uint64(1)).astype(np.intp) << i
        for i, bit in enumerate(block)
    )


def counts_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return a table where ``[d, value]`` counts the fingerprints whose block is exactly d bits from ``value``."""
    values = np.arange(len(histogram))
    counts = np.vstack([histogram, np.zeros((distance, len(histogram)))])
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, values ^ (1 << bit)]
    return counts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[p, t + 1, f]`` is the cost of threshold t in partition p for fingerprint f, for t from -1 to the distance.
    Each threshold uses t + 1 out of a total budget of ``distance + 1``. The result has one row per partition.
    """
    budget, size = costs.shape[1] - 1, costs.shape[2]
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining, allocations = np.full(size, budget), []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(size)])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and their per-block ``counts_by_distance`` tables, computed over all ``size`` fingerprints."""

    distance: int
    size: int
    partitions: Sequence[BitPositions]
    block_counts: dict[BitPositions, np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        return allocate_thresholds(
            np.stack([self._costs(fingerprints, bits) for bits in self.partitions])
        )

    def estimated_candidates(
        self, fingerprints: np.ndarray, partition: BitPositions
    ) -> np.ndarray:
        """Estimate the candidate count for each threshold from 0 to ``distance``, assuming independent blocks."""
        estimate = np.zeros((self.distance + 1, len(fingerprints)))
        estimate[0] = self.size
        for block in split_into_blocks(partition):
            fractions = (
                self.block_counts[block][:, extract_block_values(fingerprints, block)]
                / self.size
            )
            estimate = np.stack(
                [
                    (estimate[: d + 1] * fractions[d::-1]).sum(axis=0)
                    for d in range(self.distance + 1)
                ]
            )
        return estimate.cumsum(axis=0)

    def _costs(self, fingerprints: np.ndarray, partition: BitPositions) -> np.ndarray:
        # Probing a fingerprint's own bucket reuses its index entry, so it adds no shuffle cost.
        num_probes = np.array(
            [
                [_hamming_ball_size(len(partition), threshold) - 1]
                for threshold in range(self.distance + 1)
            ]
        )
        search_costs = (
            self.estimated_candidates(fingerprints, partition) + PROBE_COST * num_probes
        )
        return np.vstack([np.zeros(len(fingerprints)), search_costs])


def generate_flip_masks(partition: BitPositions, num_flips: int) -> np.ndarray:
    """Return all XOR masks that flip exactly ``num_flips`` bits of a partition."""
    return np.array(
        [bits_to_mask(bits) for bits in combinations(partition, num_flips)], np.uint64
    )


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(threshold + 1))
