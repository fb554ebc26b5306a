"""Tests for SimHash fingerprints, pigeonhole probe planning and near-duplicate clustering, against brute force."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from clicksieve.llm import queries
from clicksieve.llm.dedup import pigeonhole
from clicksieve.llm.dedup.hamming import find_hamming_edges, plan_probes
from clicksieve.llm.dedup.simhash import (
    drop_near_duplicates,
    simhash,
    find_simhash_components,
)
from clicksieve.session import create_small_df
from tests.helpers import count_rows
from tests.llm.corpora import (
    find_connected_components,
    documents,
    get_min_component_ids,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_near_duplicate_components(
    fingerprints: np.ndarray, distance: int
) -> list[int]:
    is_near = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    return find_connected_components(len(fingerprints), np.argwhere(is_near))


def brute_force_dedup(rows) -> Counter:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = find_near_duplicate_components(np.array(fingerprints, np.uint64), 2)
    return Counter(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            get_min_component_ids(ids, roots),
        )
    )


def make_skewed_fingerprints() -> np.ndarray:
    """Generate fingerprints by short random walks from starting points that are uniform or share a 40-bit prefix."""
    rng = Random(3)
    values = set()
    for i in range(700):
        value = (
            rng.getrandbits(64)
            if i % 3 == 0
            else 0xFEDCBA9876 << 24 | rng.getrandbits(24)
        )
        for _ in range(rng.randint(1, 4)):
            values.add(
                value := value
                ^ pigeonhole.bits_to_mask(rng.sample(range(64), rng.randint(1, 4)))
            )
    return np.array(sorted(values), np.uint64)


def to_nodes_df(spark, fingerprints: np.ndarray):
    return create_small_df(spark, zip(fingerprints.view(np.int64)), "node bigint")


@given(st.text("aB \n\x1cÉ ", max_size=30), st.integers(1, 4))
def test_simhash_matches_reference_implementation(text, shingle_size):
    assert simhash(text.encode(), shingle_size) == reference_simhash(text, shingle_size)


@pytest.mark.parametrize(
    "text", ["x" * 200_000, "a" + " " * 200_000 + "b", "a " + "y" * 200_000 + " b c d"]
)
def test_window_boundaries_do_not_split_words_or_shingles(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(("partitions", "distance"), [(1, 2), (2, 2), (3, 2), (3, 5)])
def test_thresholds_minimize_cost_under_sum_constraint(partitions, distance):
    costs = np.random.default_rng(0).random((partitions, distance + 2, 20))
    feasible = [
        alloc
        for alloc in product(range(distance + 2), repeat=partitions)
        if sum(alloc) == distance + 1
    ]
    for i, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            feasible, key=lambda alloc: costs[range(partitions), alloc, i].sum()
        )


def test_correlated_bits_are_grouped_in_one_unprobed_partition(spark):
    rng = np.random.default_rng(0)
    correlated_mask = np.uint64(pigeonhole.bits_to_mask(range(0, 64, 3)))
    fingerprints = rng.integers(2**64, size=6_000, dtype=np.uint64) & ~correlated_mask
    fingerprints[::2] |= correlated_mask
    plan = plan_probes(to_nodes_df(spark, fingerprints), len(fingerprints), 2)
    assert pigeonhole.bits_to_mask(plan.partitions[0]) == correlated_mask
    assert set(plan.thresholds(fingerprints)[0]) == {-1}


def test_larger_corpora_use_wider_bit_partitions():
    assert [pigeonhole.partition_count(size, 2) for size in (10**6, 10**11)] == [3, 2]


@pytest.mark.parametrize(
    ("distance", "bucket_rows", "partitions"),
    [(2, 60, 3), (3, 1_000, 4), (2, 1_000, 2)],
)
def test_skewed_buckets_preserve_connected_components(
    spark, monkeypatch, distance, bucket_rows, partitions
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    fingerprints = make_skewed_fingerprints()
    edges = find_hamming_edges(
        to_nodes_df(spark, fingerprints), distance, bucket_rows
    ).toArrow()
    endpoints = (
        np.searchsorted(fingerprints, column.to_numpy().view(np.uint64))
        for column in edges.columns
    )
    assert find_connected_components(
        len(fingerprints), zip(*endpoints)
    ) == find_near_duplicate_components(fingerprints, distance)


def test_edge_case_rows_match_brute_force(odd_documents):
    assert count_rows(find_simhash_components(odd_documents)) == brute_force_dedup(
        make_edge_case_rows()
    )
    deduped_df = drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert count_rows(deduped_df.select("doc_id")) == Counter(
        zip([1, 4, 5, 7, 9, 10, 11, 11, None, -(2**63), 2**63 - 1])
    )


def test_keeps_one_document_from_large_near_duplicate_cluster(spark, as_if_large):
    rng = Random(4)
    original = prose(rng, 700)
    rows = [
        (i, f"{original} {prose(rng, i % 4)}" if i % 3 else prose(rng, 50))
        for i in range(300)
    ]
    expected = brute_force_dedup(rows)
    assert count_rows(find_simhash_components(documents(spark, rows))) == expected
    deduped_ids = count_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id")
    )
    assert (
        deduped_ids == Counter({row[2:] for row in expected}) and len(deduped_ids) < 120
    )


def test_empty_input_returns_empty_output(no_documents):
    assert find_simhash_components(no_documents).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = queries.read_table(spark, data_dir, "documents").collect()
    assert count_rows(queries.simhash_dedup(spark, data_dir)) == brute_force_dedup(rows)
