"""Corpus column names, text column helpers and content hash keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"

CONTENT_KEY_COLUMNS = ("key_high", "key_low")


def text_or_empty(name: str = TEXT) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(DOC_ID, text_or_empty())


def content_key(
    *columns: str, names: tuple[str, str] = CONTENT_KEY_COLUMNS
) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as two bigint columns. It is never null, so joins on it are null-safe."""
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    return [
        xxhash64(lit(salt), *hash_inputs).alias(name) for salt, name in enumerate(names)
    ]
