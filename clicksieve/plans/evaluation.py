"""Queries that evaluate the serving model against the labelled click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs.scoring import score_batch, measure_count_overflow_impact
from clicksieve.operators.evaluation import (
    compute_all_metrics,
    compute_confusion_matrix,
    compute_roc_points,
)
from clicksieve.plans.inputs import read_labelled_clicks, load_serving_model


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, with per-class recall and precision."""
    return compute_confusion_matrix(_score_training_log(spark, data_dir))


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of both the hard predictions and the predicted probabilities."""
    metrics = compute_all_metrics(_score_training_log(spark, data_dir))
    return metrics.select(
        "positives", "negatives", "tpr", "tnr", "hard_auc", "soft_auc"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at every distinct probability, for choosing a decision threshold."""
    return compute_roc_points(_score_training_log(spark, data_dir))


def count_wrapping_impact(
    spark: SparkSession, data_dir: str, count_bits: int = 16
) -> DataFrame:
    """Count predictions changed by integer overflow, to check whether a model works with both wrapped and full counts."""
    return measure_count_overflow_impact(
        read_labelled_clicks(spark, data_dir),
        load_serving_model(spark, data_dir),
        count_bits,
    )


def _score_training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_batch(
        read_labelled_clicks(spark, data_dir), load_serving_model(spark, data_dir)
    )
