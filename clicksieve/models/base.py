"""Common fit and predict interfaces for all classifiers."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clicksieve.models.training_set import TrainingSet
from clicksieve.schema import PREDICTION, SCORE


class Model(Protocol):
    features: tuple[str, ...]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score``, which increases with the download probability, and ``prediction`` (0.0 or 1.0)."""


class Learner(Protocol):
    def fit(self, training: TrainingSet) -> Model: ...


def with_prediction(df: DataFrame, score: Column, threshold: float = 0.5) -> DataFrame:
    """Add a ``score`` column and a ``prediction`` column that is 1.0 where the score exceeds the threshold."""
    return df.withColumn(SCORE, score).withColumn(
        PREDICTION, (col(SCORE) > threshold).cast("double")
    )
