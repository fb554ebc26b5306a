"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, lpad, struct
from xxhash import xxh64_intdigest

from clicksieve.llm.common.batches import ColumnBatch, derive_columns
from clicksieve.llm.common.columns import (
    CONTENT_KEY_COLUMNS,
    DOC_ID,
    TEXT,
    content_key,
    text_or_empty,
    select_texts,
)
from clicksieve.llm.common.components import assign_component_ids
from clicksieve.llm.common.joins import resample_documents, attach
from clicksieve.llm.dedup.hamming import find_hamming_edges
from clicksieve.llm.dedup.pigeonhole import BITS, to_bit_matrix
from clicksieve.schema import COPIES
from clicksieve.sources.scratch import materialize_narrow

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_WINDOW_BYTES = 2**16
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]|\Z")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its XXH64 shingle hashes, counting repeats.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def find_simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``documents``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the minimum
    ``doc_id`` in the connected component. Texts are never truncated. Null and blank texts have fingerprint 0 and are
    linked as usual. Duplicate input rows produce duplicate output rows. ``component_id`` is null only if all ids in
    the component are null.
    """
    fingerprints = _compute_fingerprints(select_texts(documents), shingle_words)
    nodes = fingerprints.groupBy("node").agg(
        F.min(DOC_ID).alias("least"), count("*").alias("rows")
    )
    labelled_df = attach(
        fingerprints,
        _find_duplicate_components(materialize_narrow(nodes), max_distance),
        ["node"],
    )
    fingerprint_hex = lower(lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint")
    return labelled_df.select(
        DOC_ID, fingerprint_hex, coalesce("component_id", DOC_ID).alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the minimum ``doc_id`` in each ``find_simhash_components`` component, with all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, and only one copy of a duplicated row is kept.
    """
    fingerprints = _compute_fingerprints(
        documents.select(DOC_ID, *content_key(DOC_ID, TEXT), text_or_empty()),
        shingle_words,
    )
    sort_key = struct(col(DOC_ID).isNull(), DOC_ID, *CONTENT_KEY_COLUMNS)
    nodes = materialize_narrow(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("least"))
    )
    components = assign_component_ids(
        nodes, find_hamming_edges(nodes, max_distance), "least"
    ).select("node", "leader")
    representatives = (
        attach(nodes, components, ["node"])
        .filter("coalesce(leader, node) = node")
        .select("least.*")
    )
    return resample_documents(
        documents,
        (DOC_ID, TEXT),
        fingerprints,
        representatives.withColumn(COPIES, lit(1)),
    )


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the text column with its SimHash as the signed integer ``node``, and materialize the result."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(batch: pa.Array) -> ColumnBatch:
        encoded = batch.cast(pa.large_binary()).to_pylist()
        return [
            np.array(
                [simhash(text, shingle_words) for text in encoded], np.uint64
            ).view(np.int64)
        ]

    return materialize_narrow(derive_columns(texts, TEXT, hash_batch, "node bigint"))


def _find_duplicate_components(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``component_id`` of each fingerprint that is linked to another or shared by multiple rows."""
    components = assign_component_ids(
        nodes, find_hamming_edges(nodes, max_distance), "least"
    )
    duplicates_df = attach(nodes, components, ["node"]).filter(
        "leader IS NOT NULL OR rows > 1"
    )
    return materialize_narrow(
        duplicates_df.select(
            "node", coalesce("component_id", "least").alias("component_id")
        )
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one window at a time to avoid holding all the words of a long text in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + _WINDOW_BYTES).end()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        if len(words) >= shingle_words:
            has_full_shingle = True
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
