"""Turn raw documents into training tokens: toxicity filtering, exact and near deduplication, source mixing, tokenisation.

Each stage is a function of ``(spark, docs, sf_dir)`` that receives the full output of the previous stage. All stages
except the last preserve their input columns. ``sf_dir`` is the data directory containing ``documents`` and ``labels``.

Null texts are treated as empty, long texts are never truncated, and empty input produces empty output. Nulls in other
columns, and extra columns with any name, pass through unchanged.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from clicksieve.llm import queries
from clicksieve.llm.dedup.exact import drop_exact_duplicates
from clicksieve.llm.dedup.simhash import drop_near_duplicates
from clicksieve.llm.filters.toxicity import drop_toxic_documents
from clicksieve.llm.mixing import mix_documents
from clicksieve.session import build_session
from clicksieve.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``. Duplicate rows are all kept or all dropped."""
    return drop_toxic_documents(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including duplicate rows, keeping one row with the largest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID (nulls last) per connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, keeping its ID, to match the source weights. Null counts as a source."""
    return mix_documents(docs, queries.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token IDs, with digests of the IDs and of the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
