"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame

from clicksieve.llm import queries
from clicksieve.llm.mixing import mix_documents, plan_mix
from tests.helpers import count_rows, to_pandas
from tests.llm.corpora import documents, make_edge_case_rows, split_words


def compute_expected_targets(rows, weights=(5, 2, 1)) -> dict:
    """Return the (size, target) word counts for each source, computed with exact arithmetic."""
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    remaining_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    while remaining_weights:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(remaining_weights.values())
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                remaining_weights.pop(source) * words_per_weight, 3 * sizes[source]
            )
    return {source: (sizes[source], float(targets[source])) for source in sizes}


def assert_mix_plan_invariants(plan: DataFrame, rows) -> None:
    plan_pdf = to_pandas(plan).set_index("doc_id")
    targets = compute_expected_targets(rows)
    assert sorted(plan_pdf.index) == sorted(row[0] for row in rows)
    assert (
        plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]
    ).all() and plan_pdf.copies.between(0, 3).all()
    assert ((plan_pdf.copies - plan_pdf.rate).abs() <= 1).all()
    for source, (size, target) in targets.items():
        source_pdf = plan_pdf.loc[[row[0] for row in rows if row[2] == source]]
        assert set(source_pdf.source_size) == {size} == {source_pdf["size"].sum()}
        np.testing.assert_allclose(source_pdf.target, target, rtol=1e-12)
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2
        assert (source_pdf.rate * source_pdf["size"]).sum() == pytest.approx(
            target, rel=1e-6, abs=0.5
        )
        unclipped_pdf = source_pdf[
            (source_pdf["size"] > 0) & source_pdf.rate.between(1e-20, 2.999)
        ]
        assert (
            len(unclipped_pdf) < 2
            or np.ptp(np.log(unclipped_pdf.rate) / unclipped_pdf["size"]) < 1e-12
        )


@pytest.fixture(scope="module")
def uneven_rows():
    """Return skewed rows: one source has half of them, and some sources are small enough to hit the upsampling cap."""
    rng = Random(5)
    sources = rng.choices(
        ["a", "b", "c", "d", "e", "é", None], [1, 50, 20, 8, 3, 10, 8], k=1_500
    )
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1.3)), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sources_reach_targets_regardless_of_row_order_and_partitioning(
    spark, uneven_rows, request
):
    plan = plan_mix(documents(spark, uneven_rows), (5, 2, 1))
    assert_mix_plan_invariants(plan, uneven_rows)
    baseline = count_rows(plan)
    request.getfixturevalue("as_if_large")
    assert (
        count_rows(
            plan_mix(documents(spark, uneven_rows[::-1]).repartition(5), (5, 2, 1))
        )
        == baseline
    )


def test_respects_named_weights_and_reduced_budget(spark, uneven_rows):
    mixed_rows = mix_documents(
        documents(spark, uneven_rows), {"b": 3, None: 1, "absent": 9}, budget=0.4
    ).collect()
    words_by_source = Counter()
    for row in mixed_rows:
        words_by_source[row.source] += len(split_words(row.text))
    total_words = sum(len(split_words(row[1])) for row in uneven_rows)
    assert dict(+words_by_source) == pytest.approx(
        {"b": 0.3 * total_words, None: 0.1 * total_words}, rel=0.05
    )


def test_edge_case_rows_have_correct_sizes_and_mix_matches_plan(odd_documents):
    targets = compute_expected_targets(make_edge_case_rows())
    plan_rows = plan_mix(odd_documents, (5, 2, 1)).collect()
    expected_rows = (
        (doc_id, len(split_words(text)), *targets[source])
        for doc_id, text, source in make_edge_case_rows()
    )
    actual, expected = (
        Counter((*row[:3], round(row[3], 6)) for row in rows)
        for rows in (plan_rows, expected_rows)
    )
    assert actual == expected
    assert all(row.copies == 1 for row in plan_rows if not row.size)
    mixed_df = mix_documents(odd_documents, (5, 2, 1))
    assert mixed_df.columns == odd_documents.columns
    assert count_rows(mixed_df.select("doc_id")) == Counter(
        row[:1] for row in plan_rows for _ in range(row.copies)
    )


def test_duplicate_rows_are_sampled_individually(spark):
    mixed_df = mix_documents(
        documents(spark, [(1, "x y", "a")] * 600 + [(2, "x y", "b")] * 400), (1, 3)
    )
    assert count_rows(mixed_df.select("doc_id")) == {(1,): 250, (2,): 750}


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert plan_mix(no_documents, (5, 2, 1)).isEmpty()
    assert count_rows(plan_mix(documents(spark, [(1, None)]), (5, 2, 1))) == {
        (1, 0, 0, 0.0, 0, 1, 1.0): 1
    }


def test_query_satisfies_mix_plan_invariants(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_mix_plan_invariants(queries.source_mix(spark, data_dir), rows)
