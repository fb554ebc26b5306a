"""Tests for the utilities shared by the corpus operators."""

import re
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clicksieve.llm.common.batches import slice_batches
from clicksieve.llm.common.columns import content_key, select_texts
from clicksieve.llm.common.components import (
    EDGE_SCHEMA,
    find_component_roots,
    compute_star_edges,
)
from clicksieve.llm.common.linear import minimise_lbfgs
from clicksieve.llm.common.words import WordSpans
from clicksieve.session import create_small_df
from tests.helpers import count_rows
from tests.llm.corpora import find_connected_components, split_words


@given(
    st.lists(
        st.text("ab \n\x0bé,\x00", max_size=40) | st.text(max_size=30),
        min_size=1,
        max_size=5,
    )
)
def test_words_are_split_on_whitespace_and_hashed_by_full_content(texts):
    words = WordSpans.between_spaces(pa.array(texts))
    expected = [word for text in texts for word in split_words(text)]
    assert words.per_text.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_normalised_words_ignore_case_and_punctuation():
    words = WordSpans.normalised(pa.array(["“ÉCOLE”—Idiot!!", "école idiot"]))
    assert words.hashes[:2].tolist() == words.hashes[2:].tolist()


def test_slice_batches_respects_size_limit_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in [5, 900, 40, 40, 40, 0, 7]]}
    )
    slices = list(slice_batches([batch], 100))
    assert all(
        batch_slice.nbytes <= 100 or batch_slice.num_rows == 1 for batch_slice in slices
    )
    assert pa.Table.from_batches(slices).equals(pa.table(batch))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_star_edges_point_to_min_node_in_component(edges):
    nodes, roots = compute_star_edges(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == {
        node: root
        for node, root in enumerate(find_connected_components(31, edges))
        if node != root
    }


def test_component_roots_resolve_long_chain_and_hub_across_partitions(
    spark, as_if_large
):
    nodes = Random(0).sample(range(900), 900)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], node) for node in nodes[301:800]),
        (nodes[850],) * 2,
    ]
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(900, edges))
        if node != root
    ]
    assert (
        sorted(
            count_rows(
                find_component_roots(create_small_df(spark, edges, EDGE_SCHEMA))
            ).elements()
        )
        == expected
    )


def test_content_key_distinguishes_nulls_and_their_positions(spark):
    df = create_small_df(
        spark,
        [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None)],
        "x string, y string",
    )
    assert len(count_rows(df.select(*content_key("x", "y")))) == 5


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is deliberately invalid UTF-8.
    df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert re.fullmatch("a�b", select_texts(df).first().text)


def test_lbfgs_converges_on_ill_conditioned_problem():
    scales = np.logspace(0, 3, 20)
    solution = minimise_lbfgs(
        lambda x: (scales @ (x - 1) ** 2, 2 * scales * (x - 1)),
        np.zeros(20),
        tolerance=1e-12,
    )
    np.testing.assert_allclose(solution, 1, atol=1e-3)
