"""Model evaluation metrics for labelled rows with a ``score`` and a ``prediction``.

If a ``copies`` column is present, each row is weighted by that number of clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, inline, lit, struct

from clicksieve.functions.numbers import safe_divide, sum_if
from clicksieve.operators.running_totals import magnitude_bucket, with_running_totals
from clicksieve.schema import COPIES, LABEL, PREDICTION, SCORE
from clicksieve.sources.scratch import materialize

# Maps each confusion matrix outcome to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def count_outcomes(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per ``by`` group."""
    return scored.groupBy(*by).agg(*_build_outcome_aggregates(scored))


def with_rates(outcome_counts: DataFrame) -> DataFrame:
    """Add the class counts, ``tpr``, ``tnr`` and ``hard_auc`` (the ROC AUC of the 0/1 predictions)."""
    counts_df = outcome_counts.withColumns(
        {"positives": expr("tp + fn"), "negatives": expr("tn + fp")}
    )
    rates_df = counts_df.withColumns(
        {"tpr": safe_divide("tp", "positives"), "tnr": safe_divide("tn", "negatives")}
    )
    return rates_df.withColumns(
        {"n_test": expr("positives + negatives"), "hard_auc": expr("(tpr + tnr) / 2")}
    )


def hard_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the outcome counts and derived rates. A rate is null if a class it depends on is absent."""
    return with_rates(count_outcomes(scored, by))


def compute_all_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``hard_metrics`` plus ``soft_auc``, the exact ROC AUC of the scores with ties counted as half."""
    score_counts = _cumulative_counts_by_score(scored, by)
    negatives_ranked_below = expr("total_negatives - running_negatives + negatives / 2")
    totals = score_counts.groupBy(*by).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in OUTCOMES),
        F.sum(col("positives") * negatives_ranked_below).alias("_pairs_won"),
    )
    total_pairs = col("positives").cast("double") * col("negatives")
    return (
        with_rates(totals)
        .withColumn("soft_auc", safe_divide("_pairs_won", total_pairs))
        .drop("_pairs_won")
    )


def compute_roc_points(scored: DataFrame) -> DataFrame:
    """Compute one ROC point per distinct score, highest first, predicting a download at or above that threshold."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return _cumulative_counts_by_score(scored, ()).select(
        col("running_steps").alias("point_no"),
        col(SCORE).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        safe_divide(tp, "total_positives").alias("tpr"),
        safe_divide(fp, "total_negatives").alias("fpr"),
        safe_divide(tp, tp + fp).alias("download_rate"),
    )


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return all four cells, including empty ones. On the diagonal, the share columns are recall and precision."""
    count_cols = {cell: col(name) for name, cell in OUTCOMES.items()}
    cells = [
        struct(
            lit(label).alias(LABEL),
            lit(prediction).alias(PREDICTION),
            cell_count.alias("clicks"),
            safe_divide(
                cell_count, cell_count + count_cols[label, 1 - prediction]
            ).alias("share_of_label"),
            safe_divide(
                cell_count, cell_count + count_cols[1 - label, prediction]
            ).alias("share_of_prediction"),
        )
        for (label, prediction), cell_count in count_cols.items()
    ]
    return count_outcomes(scored).select(inline(array(*cells)))


def _build_outcome_aggregates(scored: DataFrame) -> list[Column]:
    weight = col(COPIES) if COPIES in scored.columns else lit(1)
    return [
        sum_if(
            expr(f"{LABEL} = {label} AND {PREDICTION} = {prediction}"), weight
        ).alias(name)
        for name, (label, prediction) in OUTCOMES.items()
    ]


def _cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per distinct score, with cumulative class counts in descending score order."""
    score_counts = with_rates(
        materialize(count_outcomes(scored, [*by, SCORE]))
    ).withColumn("steps", lit(1))
    sum_cols = ["positives", "negatives", "steps"]
    return with_running_totals(
        score_counts, sum_cols, magnitude_bucket(-col(SCORE)), [desc(SCORE)], by
    )
