"""Ordinal toxicity grading using cumulative-link regression (McCullagh, 1980) on sparse word features.

A single weight vector maps each text to a margin, and ascending thresholds split the margin into grades:
``P(grade > k) = sigmoid(margin - threshold[k])``. Grade 0 is clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    when,
    xxhash64,
)

from clicksieve.llm.common.batches import (
    ColumnBatch,
    derive_columns,
    map_batches,
    prepare_workers,
    slice_batches,
)
from clicksieve.llm.common.columns import DOC_ID, TEXT, text_or_empty, select_texts
from clicksieve.llm.common.linear import (
    SPARSE_SCHEMA,
    SparseRows,
    minimise_lbfgs,
    sigmoid,
)
from clicksieve.llm.common.words import WordSpans
from clicksieve.sources.scratch import materialize, scratch_scope

GRADE = "grade"
SCORE_SCHEMA = (
    "expected_severity double, toxic_probability double, grade int, toxic boolean"
)

MAX_EXAMPLES = 20_000
MAX_TERMS = 4_096

# Prefix lengths in bytes used as stems, so that related words (e.g. inflections of an insult) share terms.
STEM_LENGTHS = (4, 5, 7)

# Minimum G statistic for a term to count as associated with toxicity. About 1 in 10,000 terms reaches it by chance.
MIN_LIKELIHOOD_RATIO_STATISTIC = 15.1

# A term must also be at least this many times as frequent in toxic texts as in clean ones. Otherwise the model would
# learn the common words of whichever language or topic was flagged most.
MIN_LIFT = 5

_PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicVocabulary:
    """Sorted hashes of the offensive terms that a model uses as features."""

    terms: np.ndarray

    def count(self, texts: pa.Array) -> SparseRows:
        text_idx, terms = _extract_term_hashes(texts)
        is_candidate = self._sieve[terms & (2**_PREFILTER_BITS - 1)]
        text_idx = text_idx[is_candidate]
        terms = terms[is_candidate]
        term_idx = np.searchsorted(self.terms[:-1], terms)
        in_vocabulary = self.terms[term_idx] == terms
        return SparseRows.counting(
            text_idx[in_vocabulary],
            term_idx[in_vocabulary],
            len(texts),
            len(self.terms),
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Bitmap prefilter on the low hash bits that rejects most words before the binary search."""
        return (
            np.bincount(
                self.terms & (2**_PREFILTER_BITS - 1), minlength=2**_PREFILTER_BITS
            )
            > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal regression model over the ``grades`` seen in training.

    ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``.
    """

    vocabulary: ToxicVocabulary
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def score(self, texts: pa.Array, threshold: float) -> ColumnBatch:
        """Return the ``SCORE_SCHEMA`` columns. The predicted grade is the median of the fitted distribution."""
        margins = _dampen_term_counts(self.vocabulary.count(texts)).times(self.weights)
        exceedance_probs = sigmoid(margins[:, None] - self.thresholds)
        severity = self.grades[0] + exceedance_probs @ np.diff(self.grades)
        is_toxic = (self.grades > 0).astype(float)
        probability = is_toxic[0] + exceedance_probs @ np.diff(is_toxic)
        return [
            severity,
            probability,
            self.grades[(exceedance_probs > 0.5).sum(axis=1)],
            probability > threshold,
        ]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    flag_grades: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    l2_penalty: float = 0.1,
) -> ToxicityModel:
    """Fit the model to at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and an integer ``grade``: 0 is clean and higher is more severe. If the labels are binary
    (0 and 1), flagged documents are binned into up to ``flag_grades`` grades by quantiles of their offensive term
    content. The features are the ``max_terms`` words and stems most strongly associated with toxic texts.

    Labels with a null id or a null or negative grade are dropped, and a document with several labels gets the
    highest. Duplicate documents count once. With no labelled documents, the model predicts clean for every text.
    """
    valid_labels_df = labels.filter(col(DOC_ID).isNotNull() & (col(GRADE) >= 0))
    max_grades_df = valid_labels_df.groupBy(DOC_ID).agg(
        F.max(GRADE).cast("int").alias(GRADE)
    )
    sampled_df = max_grades_df.orderBy(xxhash64(DOC_ID), DOC_ID).limit(max_examples)
    with scratch_scope(documents.sparkSession):
        examples_df = materialize(
            select_texts(documents).join(broadcast(sampled_df), DOC_ID).distinct()
        )
        vocabulary = _select_terms(examples_df, max_terms)
        keyed_df = examples_df.withColumn("order", xxhash64(DOC_ID, TEXT))
        term_counts_df = derive_columns(
            keyed_df,
            TEXT,
            lambda texts: vocabulary.count(texts).to_arrow(),
            SPARSE_SCHEMA,
        )
        table = term_counts_df.orderBy("order").limit(max_examples).toArrow()
    features = _dampen_term_counts(SparseRows.from_arrow(table, len(vocabulary.terms)))
    grades = table[GRADE].to_numpy()
    if grades.max(initial=0) == 1:
        grades = _flags_to_grades(
            grades > 0, features.times(np.ones(features.width)), flag_grades
        )
    distinct_grades, ranks = np.unique(grades, return_inverse=True)
    if len(distinct_grades) < 2:
        return ToxicityModel(
            vocabulary,
            np.zeros(features.width),
            np.zeros(0),
            np.array([grades.max(initial=0)]),
        )
    return ToxicityModel(
        vocabulary, *fit_cumulative_link(features, ranks, l2_penalty), distinct_grades
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the ``SCORE_SCHEMA`` columns for each input row, in a single pass with no shuffle.

    A document is ``toxic`` if ``P(grade > 0)`` exceeds ``threshold``. Texts are never truncated, and null or empty
    texts score the same as any text with no vocabulary terms. Null and duplicate ids pass through unchanged.
    """
    return derive_columns(
        select_texts(documents),
        TEXT,
        lambda texts: model.score(texts, threshold),
        SCORE_SCHEMA,
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic. Preserves all columns and does not shuffle."""

    @arrow_udf("boolean")
    def is_toxic(texts: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({TEXT: texts})])
        return pa.array(
            np.concatenate(
                [model.score(chunk[TEXT], threshold)[-1] for chunk in chunks]
            )
        )

    prepare_workers(documents.sparkSession)
    return documents.filter(~is_toxic(text_or_empty()))


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by L2-regularised maximum likelihood. ``ranks`` must be contiguous from 0.

    The thresholds are parameterised as the first threshold and the logs of the gaps, which keeps them ordered.
    """
    num_thresholds = ranks.max()

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_thresholds:], np.cumsum(
            [params[0], *np.exp(np.minimum(params[1:num_thresholds], 30))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        margins = features.times(weights)
        upper = bounds[ranks + 1] - margins
        lower = bounds[ranks] - margins
        # sigmoid(upper) - sigmoid(lower) is the product of sigmoid(upper), sigmoid(-lower) and this factor.
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = sigmoid(upper) - 1 / gap_factor
        grad_lower = 1 / gap_factor - sigmoid(-lower)
        grad_bounds = np.bincount(
            ranks + 1, grad_upper, num_thresholds + 2
        ) + np.bincount(ranks, grad_lower, num_thresholds + 2)
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = l2_penalty * weights - features.transposed_times(
            grad_upper + grad_lower
        )
        return loss + l2_penalty * (weights @ weights) / 2, np.concatenate(
            [grad_gaps, grad_weights]
        )

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    return unpack(
        minimise_lbfgs(
            objective,
            np.concatenate(
                [
                    initial_thresholds[:1],
                    np.log(np.diff(initial_thresholds)),
                    np.zeros(features.width),
                ]
            ),
        )
    )


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    words = WordSpans.normalised(texts)
    terms = [words.hashes, *map(words.stem_hashes, STEM_LENGTHS)]
    return np.tile(words.text_no, len(terms)), np.concatenate(terms).view(np.int64)


def _dampen_term_counts(counts: SparseRows) -> SparseRows:
    """Apply log1p scaling. Counts are not normalised by text length, so a long text cannot dilute an abusive passage."""
    return replace(counts, values=np.log1p(counts.values))


def _flags_to_grades(
    is_flagged: np.ndarray, term_scores: np.ndarray, num_grades: int
) -> np.ndarray:
    bin_edges = np.unique(
        np.quantile(term_scores[is_flagged], np.arange(1, num_grades) / num_grades)
    )
    return np.where(is_flagged, 1 + np.searchsorted(bin_edges, term_scores), 0)


def _select_terms(examples_df: DataFrame, max_terms: int) -> ToxicVocabulary:
    """Select the terms most strongly associated with toxic examples, using a likelihood-ratio test."""
    total, toxic_total = examples_df.agg(F.count("*"), count_if(col(GRADE) > 0)).first()
    partial_counts_df = map_batches(
        examples_df.select(TEXT, GRADE),
        _count_texts_by_term,
        "term bigint, texts bigint, toxic bigint",
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    text_count = col("texts")
    toxic_count = col("toxic")
    alt_log_likelihood = _log_likelihood(toxic_count, text_count) + _log_likelihood(
        toxic_total - toxic_count, total - text_count
    )
    g_statistic = 2 * (
        alt_log_likelihood - _log_likelihood(lit(toxic_total), lit(total))
    )
    meets_min_lift = (
        toxic_count * (total - toxic_total)
        >= MIN_LIFT * (text_count - toxic_count) * toxic_total
    )
    top_terms_df = (
        term_counts_df.filter(
            meets_min_lift & (g_statistic >= MIN_LIKELIHOOD_RATIO_STATISTIC)
        )
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return ToxicVocabulary(
        np.sort(top_terms_df.select("term").toArrow()["term"].to_numpy())
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    return sum(
        when(count > 0, count * log(count / trials)).otherwise(0)
        for count in (successes, trials - successes)
    )


def _count_texts_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for chunk in slice_batches(batches):
        text_idx, terms = _extract_term_hashes(chunk[TEXT])
        distinct_terms, term_idx = np.unique(terms, return_inverse=True)
        doc_term_matrix = SparseRows.counting(
            text_idx, term_idx, chunk.num_rows, len(distinct_terms)
        )
        toxic_term_idx = doc_term_matrix.columns[
            chunk[GRADE].to_numpy()[doc_term_matrix.rows] > 0
        ]
        yield distinct_terms, *(
            np.bincount(indices, minlength=len(distinct_terms))
            for indices in (doc_term_matrix.columns, toxic_term_idx)
        )
