"""Vectorised word splitting and hashing, with words represented as UTF-8 byte spans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.common.batches import expand_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ASCII = bytes(range(128, 256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


_NON_WHITESPACE_MASK = ~build_byte_mask(WHITE_SPACE)
_ALPHANUMERIC_MASK = build_byte_mask(
    bytes(code for code in range(128) if chr(code).isalnum()) + NON_ASCII
)


def splitmix64_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return salted 64-bit hashes of integers, using the SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + (
        np.atleast_1d(salt).astype(np.uint64) + 1
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:starts[i] + lengths[i]]`` and belongs to text ``text_no[i]``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace, preserving case and punctuation."""
        return cls._runs(texts, _NON_WHITESPACE_MASK)

    @classmethod
    def normalised(cls, texts: pa.Array) -> WordSpans:
        """Split texts into lowercase alphanumeric words."""
        cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls._runs(pc.utf8_lower(cleaned_texts), _ALPHANUMERIC_MASK)

    @cached_property
    def text_no(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each full word."""
        chunk_counts = (self.lengths + 7) // 8
        word_indices, chunk_indices = expand_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = self.lengths[word_indices] - 8 * chunk_indices
        chunks = self._load(
            self.starts[word_indices] + 8 * chunk_indices, remaining_bytes
        )
        return np.add.reduceat(
            splitmix64_hash(chunks, remaining_bytes),
            np.cumsum(chunk_counts) - chunk_counts,
        )

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most eight) of each word, salted to differ from full-word hashes."""
        return splitmix64_hash(
            self._load(self.starts, np.minimum(self.lengths, size)), 2**32 + size
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_no, values, len(self.per_text))

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @classmethod
    def _runs(cls, texts: pa.Array, word_byte_mask: np.ndarray) -> WordSpans:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
        in_word = word_byte_mask.take(data)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        text_ends = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, text_ends)),
        )
