"""Model feature distributions: download rates, quantile bins and drift.

All statistics are derived from histograms. A key with c clicks contributes c rows whose count feature is c,
so even the count feature histograms need no join back to the clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from clicksieve.functions.calendar import time_fields
from clicksieve.functions.numbers import safe_divide
from clicksieve.operators.counts import build_count_table
from clicksieve.operators.running_totals import magnitude_bucket, with_running_totals
from clicksieve.schema import CALENDAR_FIELDS, COUNT_KEYS, LABEL, MODEL_FEATURES
from clicksieve.session import map_concurrently
from clicksieve.sources.scratch import materialize


def compute_feature_histograms(clicks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``clicks``, and ``downloads`` if labelled, per ``feature`` and ``value``. Each ``by`` group is a batch."""
    key_sets = {name: COUNT_KEYS.get(name, (name,)) for name in MODEL_FEATURES}
    has_label = LABEL in clicks.columns
    measures = [F.sum(LABEL).alias("downloads")] if has_label else []
    key_counts = build_count_table(
        clicks.withColumns(time_fields(CALENDAR_FIELDS)), by, key_sets, measures
    )
    value = when(col("feature").isin(*COUNT_KEYS), col("clicks")).otherwise(
        col("key_a")
    )
    sum_cols = ["clicks", "downloads"] if has_label else ["clicks"]
    return key_counts.groupBy(*by, "feature", value.alias("value")).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def compute_download_rates(clicks: DataFrame) -> DataFrame:
    """Compute the download rate per feature value, with count features rounded down to power-of-two buckets."""
    power_of_two = expr("shiftleft(1L, length(bin(value)) - 1)")
    bucket = when(col("feature").isin(*COUNT_KEYS), power_of_two).otherwise(
        col("value")
    )
    return (
        compute_feature_histograms(clicks)
        .groupBy("feature", bucket.alias("bucket"))
        .agg(F.sum("clicks").alias("clicks"), F.sum("downloads").alias("downloads"))
        .withColumn("download_rate", safe_divide("downloads", "clicks"))
    )


def compute_bin_edges(clicks: DataFrame, num_bins: int) -> DataFrame:
    """Compute each feature's ``num_bins - 1`` bin edges, at quantiles 1/num_bins, 2/num_bins and so on."""
    cumulative_df = _with_cumulative_counts(
        materialize(compute_feature_histograms(clicks.drop(LABEL))), ["clicks"]
    )
    edge_ranges = cumulative_df.selectExpr(
        "feature",
        "value AS edge",
        f"int((running_clicks - clicks) * {num_bins} div total_clicks) + 1 AS first_no",
        f"least(int(running_clicks * {num_bins} div total_clicks), {num_bins - 1}) AS last_no",
    )
    edge_no = explode(sequence("first_no", "last_no"))
    return edge_ranges.filter("first_no <= last_no").select(
        "feature", edge_no.alias("edge_no"), "edge"
    )


def compute_drift(train_df: DataFrame, batches_df: DataFrame, by: str) -> DataFrame:
    """Compute the batch mean, training mean and Kolmogorov-Smirnov statistic (``max_gap``) per batch and feature.

    The difference between the two CDFs peaks at, or just below, a value present in the batch. Evaluating the
    training CDF at those values is sufficient, and avoids replicating the training histogram for each batch.
    """
    histograms = [
        compute_feature_histograms(train_df.drop(LABEL)),
        compute_feature_histograms(batches_df, [by]),
    ]
    train_hist, batch_hist = map_concurrently(
        train_df.sparkSession, materialize, histograms
    )
    eval_points = batch_hist.select("feature", "value", lit(0).alias("clicks"))
    padded_train_hist = (
        train_hist.unionByName(eval_points)
        .groupBy("feature", "value")
        .agg(F.sum("clicks").alias("clicks"))
    )
    joined_cdfs = _compute_cdf(batch_hist, "batch", [by]).join(
        _compute_cdf(padded_train_hist, "train"), ["feature", "value"]
    )
    cdf_diff = expr(
        "greatest(abs(train_up_to - batch_up_to), abs(train_below - batch_below))"
    )
    summary = joined_cdfs.groupBy(by, "feature").agg(
        F.max("train_mean").alias("train_mean"),
        F.max("batch_mean").alias("batch_mean"),
        F.max(cdf_diff).alias("max_gap"),
    )
    mean_ratio = safe_divide("batch_mean", "train_mean").alias("mean_ratio")
    return summary.select(
        by, "feature", "train_mean", "batch_mean", mean_ratio, "max_gap"
    )


def _compute_cdf(
    histograms: DataFrame, prefix: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exclusive and inclusive empirical CDF at each value, along with the feature's mean."""
    weighted_df = histograms.withColumn(
        "mass", col("value").cast("double") * col("clicks")
    )
    return _with_cumulative_counts(weighted_df, ["clicks", "mass"], by).select(
        *by,
        "feature",
        "value",
        safe_divide(col("running_clicks") - col("clicks"), "total_clicks").alias(
            f"{prefix}_below"
        ),
        safe_divide("running_clicks", "total_clicks").alias(f"{prefix}_up_to"),
        safe_divide("total_mass", "total_clicks").alias(f"{prefix}_mean"),
    )


def _with_cumulative_counts(
    histograms: DataFrame, sum_cols: list[str], by: Sequence[str] = ()
) -> DataFrame:
    return with_running_totals(
        histograms,
        sum_cols,
        magnitude_bucket(col("value")),
        ["value"],
        [*by, "feature"],
    )
