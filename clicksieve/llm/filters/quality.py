"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates each
function's reliability from their agreement, and the resulting posterior labels train a linear scorer on hashed
features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicksieve.functions.numbers import seeded_random_fraction
from clicksieve.llm.common.batches import ColumnBatch, derive_columns
from clicksieve.llm.common.columns import DOC_ID, TEXT, select_texts
from clicksieve.llm.common.linear import (
    SPARSE_SCHEMA,
    SparseRows,
    minimise_lbfgs,
    sigmoid,
)
from clicksieve.llm.common.words import splitmix64_hash
from clicksieve.llm.filters.heuristics import (
    ABSTAIN,
    JUNK,
    LABELLING_FUNCTIONS,
    PROSE,
    NUM_WORD_SHAPES,
    LabellingFunction,
    TextProfile,
    votes,
)

MAX_EXAMPLES = 10_000
FEATURE_BITS = 16

# Pseudo-count of neutral words added to every text, so a couple of irregular words cannot mark a short text as junk.
SMOOTHING_WORDS = 20

# Only distinct vote patterns are collected to the driver; n labelling functions produce at most 3**n of them.
MAX_LABELLING_FUNCTIONS = 12

_VOTES = np.array([JUNK, ABSTAIN, PROSE])

# Prior vote pseudo-counts for junk (row 0) and prose (row 1). They assume each labelling function beats chance.
_PRIOR_VOTE_COUNTS = np.array([[1.0, 0.5, 0.5], [0.1, 0.5, 1.4]])


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model.

    ``vote_chances[c, j, v]`` is the probability that labelling function j casts vote v on junk (c = 0) or
    prose (c = 1).
    """

    prose_share: float
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 200
    ) -> LabelModel:
        """Run expectation-maximisation on the distinct vote ``patterns``, weighted by their document ``counts``."""
        one_hot_votes = patterns[:, :, None] == _VOTES
        prose_probs = 0.25 ** (patterns == JUNK).sum(axis=1)
        for _ in range(max_iterations):
            class_counts = counts * np.stack([1 - prose_probs, prose_probs])
            vote_counts = (
                np.einsum("cp,pjv->cjv", class_counts, one_hot_votes)
                + _PRIOR_VOTE_COUNTS[:, None]
            )
            model = cls(
                (class_counts[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            previous_probs = prose_probs
            prose_probs = model.posterior(patterns)
            if np.abs(prose_probs - previous_probs).max(initial=0) < 1e-9:
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each vote pattern."""
        log_ratios = np.log(self.vote_chances[1] / self.vote_chances[0])
        prior_log_odds = np.log(self.prose_share / (1 - self.prose_share))
        return sigmoid(
            prior_log_odds
            + log_ratios[np.arange(len(log_ratios)), patterns - JUNK].sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        junk_joint = (1 - self.prose_share) * self.vote_chances[0]
        prose_joint = self.prose_share * self.vote_chances[1]
        correct = junk_joint[:, 0] + prose_joint[:, 2]
        incorrect = junk_joint[:, 2] + prose_joint[:, 0]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityModel:
    """Linear scorer: the log-odds of prose are ``bias`` plus the smoothed per-word mean of the feature weights."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        profile = TextProfile(texts)
        word_scores = sum(
            self.weights[buckets]
            for buckets in _hash_features(profile, len(self.weights))
        )
        probabilities = sigmoid(
            self.bias
            + profile.words.sum_by_text(word_scores) / (profile.sizes + SMOOTHING_WORDS)
        )
        return np.where(profile.words.per_text > 0, probabilities, 0.0)


def fit_label_model(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> tuple[LabelModel, int]:
    """Fit the label model to the votes on all documents. Return the model and the document count."""
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"the label model takes 1 to {MAX_LABELLING_FUNCTIONS} labellers"
        )

    def compute_votes(texts: pa.Array) -> ColumnBatch:
        return [votes(TextProfile(texts), labelling_functions).tolist()]

    votes_df = derive_columns(
        select_texts(documents).select(TEXT),
        TEXT,
        compute_votes,
        "votes array<tinyint>",
    )
    pattern_table = votes_df.groupBy("votes").count().toArrow()
    patterns = (
        pc.list_flatten(pattern_table["votes"])
        .to_numpy()
        .reshape(-1, len(labelling_functions))
    )
    counts = pattern_table["count"].to_numpy()
    order = np.lexsort(patterns.T)
    return LabelModel.fit(patterns[order], counts[order]), int(counts.sum())


def fit_quality_model(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    max_examples: int = MAX_EXAMPLES,
    feature_bits: int = FEATURE_BITS,
    l2_penalty: float = 0.01,
    seed: int = 27,
) -> QualityModel:
    """Fit the label model to all documents, then train the scorer on up to ``max_examples`` posterior labels.

    Examples are sampled by a hash of ``doc_id`` and ``text``, so training is deterministic. Null texts are treated
    as empty, duplicate rows are not deduplicated, and an empty table produces a model that scores 0.5.
    """
    label_model, num_documents = fit_label_model(documents, labelling_functions)
    num_features = 2**feature_bits

    def build_examples(texts: pa.Array) -> ColumnBatch:
        profile = TextProfile(texts)
        features = _hash_features(profile, num_features)
        text_idx = np.tile(profile.words.text_no, len(features))
        counts = SparseRows.counting(
            text_idx, np.concatenate(features), len(texts), num_features
        )
        means = replace(
            counts,
            values=counts.values / (profile.sizes[counts.rows] + SMOOTHING_WORDS),
        )
        return [
            label_model.posterior(votes(profile, labelling_functions)),
            *means.to_arrow(),
        ]

    keyed_df = select_texts(documents).select(
        TEXT, seeded_random_fraction(seed, "quality", DOC_ID, TEXT).alias("lot")
    )
    sampled_df = derive_columns(
        keyed_df.filter(col("lot") * num_documents < max_examples),
        TEXT,
        build_examples,
        f"prose double, {SPARSE_SCHEMA}",
    )
    examples = sampled_df.orderBy("lot").limit(max_examples).toArrow()
    coefficients = _fit_logistic(
        SparseRows.from_arrow(examples, num_features),
        examples["prose"].to_numpy(),
        l2_penalty,
    )
    return QualityModel(label_model, coefficients[1:], float(coefficients[0]))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality`` (0 to 1) and ``kept`` (``quality >= threshold``) for each input row.

    Texts are never truncated. Null texts and texts with no words score 0. Null and duplicate ids pass through
    unchanged.
    """
    scored_df = derive_columns(
        select_texts(documents),
        TEXT,
        lambda texts: [model.score(texts)],
        "quality double",
    )
    return scored_df.withColumn("kept", col("quality") >= threshold)


def _hash_features(profile: TextProfile, num_features: int) -> list[np.ndarray]:
    """Return four hash buckets per word: the word, its shape, its shape bigram and its text's binned repetition rate."""
    words = profile.words
    shapes = profile.shapes + NUM_WORD_SHAPES * profile.echoes.astype(np.intp)
    previous_shapes = np.where(
        np.diff(words.text_no, prepend=-1) == 0, np.roll(shapes, 1), 0
    )
    repetition_bins = (10 * profile.repeated_phrases()).astype(np.intp)[words.text_no]

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (num_features - 1)

    feature_codes = (
        shapes,
        previous_shapes * 2 * NUM_WORD_SHAPES + shapes,
        repetition_bins,
    )
    lookup_tables = (
        to_buckets(splitmix64_hash(np.arange(codes.max(initial=0) + 1), salt))
        for salt, codes in enumerate(feature_codes)
    )
    return [
        to_buckets(words.hashes),
        *(table[codes] for table, codes in zip(lookup_tables, feature_codes)),
    ]


def _fit_logistic(
    features: SparseRows, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression to soft targets. Return the bias followed by the weights."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = params[0] + features.times(params[1:])
        loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + l2_penalty * (params @ params) / 2
        )
        residuals = sigmoid(margins) - targets
        return (
            loss,
            np.concatenate([[residuals.sum()], features.transposed_times(residuals)])
            + l2_penalty * params,
        )

    return minimise_lbfgs(objective, np.zeros(1 + features.width), tolerance=1e-4)
