"""Weighted training examples shared by all estimators."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from clicksieve.functions.numbers import sum_if
from clicksieve.operators.balancing import ClassCounts, LabelledRows
from clicksieve.operators.copies import COPY_NO, collapse_duplicates, expand_duplicates
from clicksieve.operators.tickets import sample_exact
from clicksieve.schema import COPIES, LABEL
from clicksieve.sources.scratch import checkpoint, materialize

logger = logging.getLogger(__name__)

FEATURE_VECTOR = "feature_vector"
WEIGHT = "weight"
EXAMPLE_ID = "example_id"

# Default limit on labelled rows for deep trees. Their size grows with the training set, and the model must fit on
# a single machine.
MAX_TRAINING_ROWS = 1_000_000

ROWS_PER_TASK = 100_000

_SAMPLE_SEED = 27


@dataclass(frozen=True)
class TrainingSet:
    """Deduplicated labelled rows, each weighted by its duplicate count.

    Estimators scan far fewer rows, especially after upsampling, while losses and impurities are unchanged. Row
    order depends only on content, so a seeded estimator always produces the same model.
    """

    examples: DataFrame
    features: tuple[str, ...]
    counts: ClassCounts

    @classmethod
    def of(
        cls,
        labelled: LabelledRows,
        features: Sequence[str],
        max_rows: int | None = None,
    ) -> TrainingSet:
        """Build a training set that can be reused across estimators, and log its class counts.

        Larger inputs are sampled uniformly down to exactly ``max_rows`` rows.
        """
        df = labelled.rows.select(*features, col(LABEL).cast("double"))
        row_count = labelled.counts.total
        if max_rows is not None and row_count > max_rows:
            df = sample_exact(df, max_rows, row_count, _SAMPLE_SEED)
            row_count = max_rows
        weighted_df = collapse_duplicates(df).select(
            *features,
            LABEL,
            col(COPIES).cast("double").alias(WEIGHT),
            xxhash64(*features, LABEL).alias(EXAMPLE_ID),
        )
        if row_count > MAX_TRAINING_ROWS:
            # Oversampled data shrinks sharply when deduplicated, so recount to avoid nearly empty partitions.
            weighted_df = materialize(weighted_df)
            row_count = weighted_df.count()
        examples_df = checkpoint(
            build_assembler(features).transform(
                _repartition_by_size(weighted_df, row_count, EXAMPLE_ID)
            )
        )
        class_count_exprs = (
            sum_if(col(LABEL) == label, col(WEIGHT).cast("bigint")) for label in (1, 0)
        )
        counts = ClassCounts(*examples_df.agg(*class_count_exprs).first())
        logger.info("training on %s", counts)
        return cls(examples_df, tuple(features), counts)

    @property
    def size(self) -> int:
        return self.counts.total

    def single_rows(self) -> DataFrame:
        """Expand the examples into one row of weight 1 per duplicate, for estimators that do their own sampling."""
        counts_df = self.examples.select(
            EXAMPLE_ID, FEATURE_VECTOR, LABEL, col(WEIGHT).cast("bigint").alias(COPIES)
        )
        expanded_df = expand_duplicates(counts_df, by=[EXAMPLE_ID])
        return _repartition_by_size(expanded_df, self.size, EXAMPLE_ID, COPY_NO).select(
            FEATURE_VECTOR, LABEL, lit(1.0).alias(WEIGHT)
        )


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURE_VECTOR)


def _repartition_by_size(df: DataFrame, row_count: int, *key_cols: str) -> DataFrame:
    """Repartition by row count rather than cluster size, since each tree-training task shuffles a histogram per node."""
    return df.repartition(
        max(2, math.ceil(row_count / ROWS_PER_TASK)), *key_cols
    ).sortWithinPartitions(*key_cols)
