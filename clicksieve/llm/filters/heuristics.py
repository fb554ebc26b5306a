"""Heuristic labelling functions for text quality. Each votes on a text or abstains; most junk triggers several."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from clicksieve.llm.common.words import (
    NON_ASCII,
    WHITE_SPACE,
    WordSpans,
    build_byte_mask,
    splitmix64_hash,
)

JUNK, ABSTAIN, PROSE = -1, 0, 1

# Character class bit flags. A word's shape is the bitwise OR of the classes of its characters.
LOWER, UPPER, DIGIT, STOP, PAUSE, EXCLAMATION, SYMBOL = (2**bit for bit in range(7))
NUM_WORD_SHAPES = 128

_CHAR_CLASS_BYTES = {
    LOWER: string.ascii_lowercase.encode() + NON_ASCII,
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    STOP: b".?",
    PAUSE: b",;:'\"()-",
    EXCLAMATION: b"!",
    0: WHITE_SPACE,
}
_CHAR_CLASS_BY_BYTE = np.select(
    [build_byte_mask(members) for members in _CHAR_CLASS_BYTES.values()],
    list(_CHAR_CLASS_BYTES),
    SYMBOL,
).astype(np.uint8)


class TextProfile:
    """Statistics for a batch of texts, shared by the labelling functions and the scorer.

    Each metric is a fraction of the text's word count.
    """

    def __init__(self, texts: pa.Array):
        self.words = WordSpans.between_spaces(texts)
        self.sizes = np.maximum(self.words.per_text, 1)

    @cached_property
    def shapes(self) -> np.ndarray:
        return np.bitwise_or.reduceat(
            _CHAR_CLASS_BY_BYTE.take(self.words.data), self.words.starts
        )

    @cached_property
    def echoes(self) -> np.ndarray:
        """Boolean mask of the words that repeat the previous word."""
        return np.diff(self._words_by_text, prepend=np.uint64(0)) == 0

    def symbol_words(self) -> np.ndarray:
        return self._share(self._has(SYMBOL))

    def letterless_words(self) -> np.ndarray:
        return self._share(~self._has(LOWER | UPPER))

    def capital_words(self) -> np.ndarray:
        return self._share(self._has(UPPER) & ~self._has(LOWER))

    def exclaimed_words(self) -> np.ndarray:
        return self._share(self._has(EXCLAMATION))

    def echoed_words(self) -> np.ndarray:
        return self._share(self.echoes)

    def irregular_words(self) -> np.ndarray:
        return self._share(
            self._has(DIGIT | EXCLAMATION | SYMBOL) | ~self._has(LOWER) | self.echoes
        )

    def commonest_word(self) -> np.ndarray:
        keys, counts = np.unique(self._words_by_text, return_counts=True)
        max_counts = np.zeros(len(self.sizes), np.int64)
        np.maximum.at(max_counts, self._text_of(keys), counts)
        return max_counts / self.sizes

    def repeated_phrases(self) -> np.ndarray:
        """Return the fraction of word trigrams that already occurred earlier in the same text."""
        return self._repeated_phrases

    def broken_phrases(self) -> np.ndarray:
        """Return the fraction of word trigrams with an irregular word, or of repeated trigrams if that is larger."""
        is_irregular = self._has(DIGIT | EXCLAMATION | SYMBOL) | ~self._has(
            LOWER | UPPER
        )
        same_text = self.words.text_no[2:] == self.words.text_no[:-2]
        irregular_counts = np.bincount(
            self.words.text_no[2:],
            (is_irregular[2:] | is_irregular[1:-1] | is_irregular[:-2]) & same_text,
            len(self.sizes),
        )
        return np.maximum(irregular_counts / self.sizes, self._repeated_phrases)

    @cached_property
    def _repeated_phrases(self) -> np.ndarray:
        hashes = self.words.hashes
        text_idx = self.words.text_no
        same_text = text_idx[2:] == text_idx[:-2]
        trigram_hashes = splitmix64_hash(
            hashes[2:], splitmix64_hash(hashes[1:-1], hashes[:-2])
        )
        keys = np.sort(self._keys(text_idx[2:][same_text], trigram_hashes[same_text]))
        return (
            np.bincount(
                self._text_of(keys[1:][keys[1:] == keys[:-1]]),
                minlength=len(self.sizes),
            )
            / self.sizes
        )

    @cached_property
    def _words_by_text(self) -> np.ndarray:
        return self._keys(self.words.text_no, self.words.hashes)

    def _keys(self, text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Build composite keys with the hash in the high bits and the text index in the low bits."""
        return hashes << np.uint64(len(self.sizes).bit_length()) | text_idx.astype(
            np.uint64
        )

    def _text_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(2 ** len(self.sizes).bit_length() - 1)).astype(np.intp)

    def _has(self, char_classes: int) -> np.ndarray:
        return self.shapes & char_classes > 0

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.words.text_no[word_mask], minlength=len(self.sizes))
            / self.sizes
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes ``PROSE`` when ``measure`` is at most ``prose_up_to`` and ``JUNK`` when it is at least ``junk_from``.

    Abstains between the thresholds and on texts with no words. A ``JUNK`` vote also requires at least
    ``min_offences`` matching words.
    """

    measure: Callable[[TextProfile], np.ndarray]
    prose_up_to: float
    junk_from: float
    min_offences: int = 4

    def vote(self, profile: TextProfile) -> np.ndarray:
        values = self.measure(profile)
        is_junk = (values >= self.junk_from) & (
            np.rint(values * profile.sizes) >= self.min_offences
        )
        conditions = [profile.words.per_text == 0, is_junk, values <= self.prose_up_to]
        return np.select(conditions, [ABSTAIN, JUNK, PROSE], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction(TextProfile.symbol_words, 0.05, 0.2),
    LabellingFunction(TextProfile.letterless_words, 0.1, 0.25),
    LabellingFunction(TextProfile.capital_words, 0.1, 0.3),
    LabellingFunction(TextProfile.exclaimed_words, 0.05, 0.25),
    LabellingFunction(TextProfile.echoed_words, 0.05, 0.2),
    LabellingFunction(TextProfile.irregular_words, 0.15, 0.3),
    LabellingFunction(TextProfile.commonest_word, 0.15, 0.25, min_offences=6),
    LabellingFunction(TextProfile.repeated_phrases, 0.2, 0.5),
    LabellingFunction(TextProfile.broken_phrases, 0.25, 0.5, min_offences=10),
)


def votes(
    profile: TextProfile, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.vote(profile) for lf in labelling_functions]).astype(
        np.int8
    )
