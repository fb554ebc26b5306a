"""Extract the main text of web pages by classifying text blocks with a decision tree trained on a few labelled pages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from clicksieve.llm.common.batches import (
    ColumnBatch,
    derive_columns,
    map_batches,
    slice_batches,
)
from clicksieve.llm.common.columns import TEXT, text_or_empty
from clicksieve.llm.web.block_features import FEATURES, block_features
from clicksieve.llm.web.blocks import parse_page
from clicksieve.llm.web.decision_tree import DecisionTree

HTML = "html"
MAX_LABELLED_PAGES = 2_000


def fit_block_classifier(
    labelled_df: DataFrame,
    max_pages: int = MAX_LABELLED_PAGES,
    max_depth: int = 12,
    min_leaf_blocks: int = 4,
    leaf_cost: float = 6.0,
) -> DecisionTree:
    """Train a block classifier on up to ``max_pages`` pages, sampled deterministically by content hash.

    ``labelled_df`` must contain ``html`` and its main ``text``, with one block per line. Nulls are treated as empty
    strings. With no training blocks, the tree rejects every block. A leaf is pruned unless it corrects more than
    ``leaf_cost`` misclassified blocks.
    """
    pages_df = labelled_df.select(text_or_empty(HTML), text_or_empty(TEXT))
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    sample_df = (
        pages_df.orderBy(xxhash64(HTML, TEXT))
        .limit(max_pages)
        .repartition(num_partitions)
    )
    schema = ", ".join(f"{name} double" for name in (*FEATURES, "is_main"))
    training_data = np.column_stack(
        map_batches(sample_df, _label_blocks, schema).toArrow().columns
    )
    return DecisionTree.fit(
        training_data[:, :-1],
        training_data[:, -1],
        max_depth,
        min_leaf_blocks,
        leaf_cost,
    )


def extract_main_text(
    pages_df: DataFrame, classifier: DecisionTree, separator: str = " "
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input row, in a single pass without a shuffle.

    The ``html`` blocks classified as main content are concatenated in document order. Pages are parsed in full
    regardless of length or malformed markup. The text is empty if the page is null or empty, or has no main content
    blocks. IDs and URLs pass through unchanged, including nulls and duplicates.
    """
    html_df = pages_df.select("page_id", "url", text_or_empty(HTML))
    return derive_columns(
        html_df,
        HTML,
        lambda batch: [
            extract_texts_from_html(batch.to_pylist(), classifier, separator)
        ],
        f"{TEXT} string",
    )


def extract_texts_from_html(
    html_docs: list[str], classifier: DecisionTree, separator: str = " "
) -> list[str]:
    pages = list(map(parse_page, html_docs))
    is_main = classifier.predict(np.concatenate(list(map(block_features, pages))))
    page_masks = np.split(is_main, np.cumsum([len(page.blocks) for page in pages]))
    return [
        separator.join(block.text for block in compress(page.blocks, mask))
        for page, mask in zip(pages, page_masks)
    ]


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in slice_batches(batches):
        pages = list(map(parse_page, batch[HTML].to_pylist()))
        line_sets = (
            {" ".join(line.split()) for line in text.split("\n")}
            for text in batch[TEXT].to_pylist()
        )
        labels = [
            float(block.text in main_lines)
            for page, main_lines in zip(pages, line_sets)
            for block in page.blocks
        ]
        yield [*np.concatenate(list(map(block_features, pages))).T, labels]
