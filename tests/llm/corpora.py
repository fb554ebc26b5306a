"""Builders for small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from clicksieve.session import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept copies size node parent fingerprint content document component_id salts spans grade toxic quality token_ids "
    "target rate key_high repeated _frequency _hot rows lot"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu wa".split()


def prose(rng: Random, num_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that", "for"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [""] * 10 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (
            row[0],
            row[1],
            "en",
            row[2] if len(row) > 2 else "web",
            row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return create_small_df(spark, full_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicates and an ID shared by two texts."""
    rng = Random(1)
    long_text = prose(rng, 120_000)
    duplicate_text = prose(rng, 40)
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n\x0b\x0c\r", None),
        (4, "one", None),
        (5, "Two WORDS", "böcker"),
        (6, "two words", "Zines"),
        (7, long_text, "web"),
        (8, long_text + " end", "web"),
        (9, "naïve 日本語 😀 a b \x00 İ <|endoftext|>", "😀"),
        (10, duplicate_text, "web"),
        (10, duplicate_text, "web"),
        (11, prose(rng, 30), ""),
        (11, prose(rng, 30), ""),
        (None, duplicate_text, "web"),
        (None, prose(rng, 25), None),
        (-(2**63), prose(rng, 20), "～"),
        (2**63 - 1, prose(rng, 20), "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, a dotted column name, and an unhashable map column."""
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")
    }
    return df.withColumns({**extra_columns, "settings": create_map(lit("a"), lit(1))})


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node in the connected component of each node in ``range(num_nodes)``, using union-find."""
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parents[high] = low
    return list(map(find, range(num_nodes)))


def get_min_component_ids(ids: list, roots: list[int]) -> list:
    """Return the smallest non-null ID in each row's component, or None if all of the component's IDs are null."""
    min_id_by_root = {}
    for row_id, root in zip(ids, roots):
        if row_id is not None:
            min_id_by_root[root] = min(row_id, min_id_by_root.get(root, row_id))
    return list(map(min_id_by_root.get, roots))
