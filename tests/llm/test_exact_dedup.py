"""Tests for counting quotient filters and exact deduplication."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicksieve.llm import queries, queries_sql
from clicksieve.llm.dedup.exact import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from clicksieve.llm.dedup.quotient_filter import QuotientFilter, merge_in_tiers
from clicksieve.sources.scratch import materialize
from tests.helpers import (
    assert_tables_equal,
    count_rows,
    get_physical_plan,
    run_duckdb_sql,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose


def get_fingerprint_counts(quotient_filter: QuotientFilter) -> dict:
    fingerprints, counts = quotient_filter.items()
    assert fingerprints.tolist() == sorted(set(fingerprints.tolist()))
    return dict(zip(fingerprints.tolist(), counts.tolist()))


def brute_force_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


@given(st.data(), st.integers(1, 63))
def test_filters_of_any_size_serialize_and_merge_losslessly(data, bits):
    values = st.integers(0, 2**bits - 1) | st.integers(max(2**bits - 9, 0), 2**bits - 1)
    multisets = data.draw(
        st.lists(
            st.dictionaries(values, st.integers(1, 2**40), max_size=40),
            min_size=1,
            max_size=7,
        )
    )
    filters = []
    for multiset in multisets:
        keys = sorted(multiset)
        original = QuotientFilter.from_sorted(
            np.array(keys, np.uint64), np.array([*map(multiset.get, keys)], int), bits
        )
        filters.append(QuotientFilter.from_bytes(original.to_bytes()))
        assert get_fingerprint_counts(filters[-1]) == multiset
    assert get_fingerprint_counts(merge_in_tiers(filters, fan_in=2)) == sum(
        map(Counter, multisets), Counter()
    )


def test_serialized_filter_is_smaller_than_raw_fingerprints():
    fingerprints = (
        np.random.default_rng(0).integers(2**40, size=60_000).astype(np.uint64)
    )
    serialized = QuotientFilter.from_sorted(
        *np.unique(fingerprints, return_counts=True), 40
    ).to_bytes()
    assert 8 * len(serialized) / len(fingerprints) < 29


def test_only_duplicate_fingerprints_are_selected_for_verification(spark):
    fingerprints_df = spark.range(0, 5_000, 1, 7).selectExpr(
        "if(id < 40, id % 10, id) * 1000003 AS fingerprint"
    )
    duplicates_df = find_duplicate_fingerprints(fingerprints_df, 40).table.drop("salts")
    assert count_rows(duplicates_df) == Counter((i * 1000003, 4) for i in range(10))


def test_edge_case_rows_match_brute_force(odd_documents):
    expected = brute_force_dedup(make_edge_case_rows())
    assert count_rows(find_exact_duplicates(odd_documents)) == expected
    deduped_df = drop_exact_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert count_rows(deduped_df.select("doc_id")) == Counter(
        row[:1] for row in expected if row[3]
    )


@pytest.mark.parametrize("bits", [3, 56])
def test_dedup_handles_fingerprint_collisions_and_skew(spark, as_if_large, bits):
    rng = Random(2)
    texts = [prose(rng, 8) for _ in range(300)]
    rows = [
        (i, texts[0] if i % 3 == 0 else rng.choice(texts)) for i in range(1_500)
    ] + [(7, texts[0])] * 300
    expected = brute_force_dedup(rows)
    assert count_rows(find_exact_duplicates(documents(spark, rows), bits)) == expected
    deduped_df = drop_exact_duplicates(documents(spark, rows), bits)
    assert count_rows(deduped_df.select("doc_id")) == Counter(
        row[:1] for row in expected if row[3]
    )


def test_documents_are_shuffled_once_when_fingerprints_exceed_broadcast_limit(
    spark, as_if_large
):
    deduped_df = drop_exact_duplicates(
        materialize(documents(spark, [(i, str(i % 300)) for i in range(400)]))
    )
    assert len(deduped_df.collect()) == 300
    final_plan = get_physical_plan(deduped_df).partition("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[document", final_plan)) == 1


def test_empty_input_returns_empty_output(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.exact_dedup(spark, data_dir).toArrow(),
        run_duckdb_sql(queries_sql.EXACT_DEDUP_SQL, data_dir),
    )
