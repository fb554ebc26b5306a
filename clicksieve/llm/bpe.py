"""Linear-time byte-level byte-pair encoding (BPE) and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes alone yields the same two tokens. The encoder therefore never replays merges over a text. It takes the
longest token that an Aho-Corasick automaton matches at each position, and falls back to shorter matches or backtracks
until adjacent tokens are compatible. Each prefix has only one such sequence, so dead-end positions are never revisited.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import cycle, islice
from pathlib import Path
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from clicksieve.llm.common.batches import ColumnBatch, derive_columns
from clicksieve.llm.common.columns import TEXT, select_texts
from clicksieve.sources import files

TOKEN_IDS = "token_ids"

# Pre-tokenisation regex used by the public 50,000-token byte-level vocabularies (GPT-2 style).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker cache limits. The entry limit applies to each cache separately; longer pieces are not cached.
CACHE_MAX_ENTRIES = 300_000
CACHE_MAX_PIECE_CHARS = 64

_LONG_TEXT_CHARS = 2**18

# Id of the empty sentinel token that precedes every piece.
_START = -1
_NO_TOKEN = pack("<i", -1)

# Letters and numbers added after Unicode 16. To match tiktoken, pre-tokenisation follows Unicode 16 and treats
# these code points as unassigned.
_POST_UNICODE_16_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    + "]"
)
_HIGH_CODE_POINT_PATTERN = re.compile(r"[^\x00-\u0557]")


@dataclass(frozen=True)
class Vocabulary:
    """A mapping of tokens to ranks, which serve as both token ids and merge order. There are no special tokens."""

    ranks: Mapping[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 token and rank per line, from a local path or any URL that Spark can read."""
        content = (
            files.read_text(spark, location)
            if "://" in location
            else Path(location).read_text()
        )
        entries = (line.split() for line in content.splitlines() if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def digest(self) -> str:
        return hashlib.sha256(repr((self.pattern, self.ranks)).encode()).hexdigest()


class Encoder:
    """BPE encoder. Each byte is represented as one Latin-1 character because the automaton requires strings."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = {
            token.decode("latin-1"): rank
            for token, rank in vocabulary.ranks.items()
            if token
        }
        self._tokens = {
            _START: "",
            **{rank: token for token, rank in self._ranks.items()},
        }
        self._id_range = (max(self._tokens) + 1) | 1
        self._max_length = max(map(len, self._ranks))
        self._splitter = regex.compile(vocabulary.pattern)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        self._matches = _BoundedCache(self._tokens_at_start)
        self._compatible = _BoundedCache(self._stay_apart)
        self._packed = _BoundedCache(self._pack_piece, CACHE_MAX_PIECE_CHARS)

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text, packed as little-endian unsigned 32-bit integers."""
        masked = (
            text
            if text.isascii() or not _HIGH_CODE_POINT_PATTERN.search(text)
            else _POST_UNICODE_16_PATTERN.sub("\uffff", text)
        )
        if masked == text and len(text) <= _LONG_TEXT_CHARS:
            return b"".join(
                map(
                    self._packed.__getitem__,
                    self._splitter.findall(text, concurrent=False),
                )
            )
        ids = bytearray()
        for match in self._splitter.finditer(masked, concurrent=False):
            ids += self._packed[text[match.start() : match.end()]]
        return bytes(ids)

    def tokenize(self, piece: str) -> list[int]:
        """Return the token ids of a Latin-1 piece. A piece in the vocabulary is one token, even if no merges produce it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        longest_prefix = self._automaton.longest_prefix
        matches = self._matches
        compatible = self._compatible
        ids, start, dead_ends = [_START], 0, set()
        while start < len(piece):
            lookahead = piece[start : start + self._max_length]
            pair_key_base = ids[-1] * self._id_range
            for token_id, length in matches[lookahead[: longest_prefix(lookahead)]]:
                if (
                    compatible[pair_key_base + token_id]
                    and start + length not in dead_ends
                ):
                    ids.append(token_id)
                    start += length
                    break
            else:
                dead_ends.add(start)
                start -= len(self._tokens[ids.pop()])
        return ids[1:]

    def _pack_piece(self, piece: str) -> bytes:
        ids = self.tokenize(
            piece if piece.isascii() else piece.encode().decode("latin-1")
        )
        return pack(f"<{len(ids)}I", *ids)

    def _tokens_at_start(self, path: str) -> tuple[tuple[int, int], ...]:
        """Return the id and length of every token that is a prefix of the automaton path, longest first."""
        lengths = [
            length for end, length in self._automaton.iter(path) if length == end + 1
        ]
        return tuple(
            (self._ranks[path[:length]], length) for length in reversed(lengths)
        )

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether applying BPE merges to the bytes of two tokens yields the same two tokens.

        ``pair_key`` encodes both token ids as ``left_id * self._id_range + right_id``.
        """
        pair = [self._tokens[token_id] for token_id in divmod(pair_key, self._id_range)]
        parts = list("".join(pair))
        get_rank = self._ranks.get
        ranks = [
            get_rank(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        while ranks and (min_rank := min(ranks)) < math.inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], math.inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], math.inf)
        return parts == [token for token in pair if token]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row of ``documents``, in one pass without a shuffle.

    Token ids are an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers as read by trainers.
    Texts are never truncated, and null or empty texts yield no tokens. Document ids pass through unchanged,
    including nulls and duplicates.
    """
    get_encoder = _make_cached_factory(documents.sparkSession, vocabulary, Encoder)

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        encoded = list(map(get_encoder().encode, texts.to_pylist()))
        return [len(ids) // 4 for ids in encoded], (
            encoded if packed else _unpack_token_ids(encoded)
        )

    schema = f"n_tokens bigint, {TOKEN_IDS} {'binary' if packed else 'array<int>'}"
    return derive_columns(select_texts(documents), TEXT, encode_batch, schema)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a binary ``decoded`` column, replacing any column of that name.

    Null ``token_ids`` decode to empty bytes. Rows with an out-of-vocabulary or truncated id decode to null.
    """
    get_token_table = _make_cached_factory(
        df.sparkSession, vocabulary, _build_token_table
    )
    is_packed = isinstance(df.schema[TOKEN_IDS].dataType, BinaryType)

    def decode_batch(column: pa.Array) -> ColumnBatch:
        if is_packed:
            column = _unpack_token_ids(
                [
                    _NO_TOKEN if len(ids) % 4 else ids
                    for ids in column.fill_null(b"").to_pylist()
                ]
            )
        return [_join_tokens(column, get_token_table())]

    return derive_columns(
        df.withColumn("decoded", df[TOKEN_IDS]),
        "decoded",
        decode_batch,
        "decoded binary",
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run a packed ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    get_encoder, get_token_table = (
        _make_cached_factory(documents.sparkSession, vocabulary, build)
        for build in (Encoder, _build_token_table)
    )

    def round_trip_batch(texts: pa.Array) -> ColumnBatch:
        encoded = list(map(get_encoder().encode, texts.to_pylist()))
        return (
            [len(ids) // 4 for ids in encoded],
            encoded,
            _join_tokens(_unpack_token_ids(encoded), get_token_table()),
        )

    return derive_columns(
        select_texts(documents),
        TEXT,
        round_trip_batch,
        f"n_tokens bigint, {TOKEN_IDS} binary, decoded binary",
    )


class _BoundedCache(dict):
    """A size-limited cache that computes values in ``__missing__``, so hits avoid a Python function call.

    When full, it evicts the newest third of its entries, since frequent keys tend to be inserted early. It is
    periodically cleared entirely in case the input distribution has changed.
    """

    def __init__(self, compute: Callable, max_key_length: int | None = None):
        self._compute = compute
        self._max_key_length = max_key_length
        self._sizes_to_keep = cycle([2 * CACHE_MAX_ENTRIES // 3] * 30 + [0])

    def __missing__(self, key):
        value = self._compute(key)
        if not self._max_key_length or len(key) <= self._max_key_length:
            if len(self) >= CACHE_MAX_ENTRIES:
                retained_entries = list(islice(self.items(), next(self._sizes_to_keep)))
                self.clear()
                self.update(retained_entries)
            self[key] = value
        return value


_worker_cache: dict[Callable, tuple[str, object]] = {}


def _make_cached_factory(
    spark: SparkSession, vocabulary: Vocabulary, build: Callable[[Vocabulary], object]
) -> Callable:
    """Return a getter for ``build(vocabulary)`` that caches the result across tasks in each Python worker."""
    return partial(
        _get_or_build,
        spark.sparkContext.broadcast(vocabulary),
        vocabulary.digest,
        build,
    )


def _get_or_build(
    shared: Broadcast, digest: str, build: Callable[[Vocabulary], object]
):
    if build not in _worker_cache or _worker_cache[build][0] != digest:
        _worker_cache[build] = digest, build(shared.value)
    return _worker_cache[build][1]


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Return the tokens indexed by id, with nulls for unused ids and a trailing null sentinel."""
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())


def _join_tokens(id_lists: pa.ListArray, token_table: pa.Array) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    )
    tokens = token_table.take(
        np.where((ids >= 0) & (ids < len(token_table)), ids, len(token_table) - 1)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b""
    )


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), "<i4")
    )
