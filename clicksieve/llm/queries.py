"""Predefined corpus queries. Each runs one production operator over a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from clicksieve.llm import bpe
from clicksieve.llm.common.columns import DOC_ID, TEXT
from clicksieve.llm.dedup.embeddings import find_embedding_components
from clicksieve.llm.dedup.exact import find_exact_duplicates
from clicksieve.llm.dedup.simhash import find_simhash_components
from clicksieve.llm.filters.quality import fit_quality_model, score_quality
from clicksieve.llm.filters.toxicity import (
    GRADE,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from clicksieve.llm.mixing import Weights, plan_mix
from clicksieve.llm.web.extraction import extract_main_text, fit_block_classifier
from clicksieve.llm.web.starter_pages import generate_synthetic_pages
from clicksieve.sources.datasets import dataset_path

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, table_name))


def source_mix(
    spark: SparkSession, data_dir: str, weights: Weights = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute how many words each document contributes to a mix with the given source weights."""
    return plan_mix(read_table(spark, data_dir, "documents"), weights)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``toxic`` flags in the ``labels`` table."""
    labels_df = read_table(spark, data_dir, "labels").select(
        DOC_ID, col("toxic").alias(GRADE)
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels_df)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the toxicity of every document."""
    return score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_block_classifier(generate_synthetic_pages(spark)),
    )
    return extracted_df.withColumn("n_chars", length(TEXT).cast("bigint"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on weak labels from the same corpus."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, fit_quality_model(documents))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    return find_simhash_components(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the highest ``doc_id`` in each group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop(bpe.TOKEN_IDS)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, packed token ids, and SHA-256 digests of the ids and the decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_path = (
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )
    vocabulary = bpe.Vocabulary.load(documents.sparkSession, vocabulary_path)
    return bpe.encode_and_decode(documents, vocabulary).select(
        DOC_ID,
        "n_tokens",
        sha2(bpe.TOKEN_IDS, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        bpe.TOKEN_IDS,
    )
