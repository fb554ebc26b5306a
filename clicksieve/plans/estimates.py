"""Approximate queries with bounded error, for logs where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.jobs.experiments import EXPERIMENT_SEED
from clicksieve.models.pipelines import PRODUCTION_FOREST
from clicksieve.operators.balancing import LabelledRows, downsample_bernoulli
from clicksieve.operators.cleaning import positives
from clicksieve.operators.distributions import compute_bin_edges
from clicksieve.operators.neighbours import nearest_neighbours
from clicksieve.operators.sketches import (
    estimate_daily_cardinalities,
    find_heavy_hitters,
    with_estimated_counts,
)
from clicksieve.plans.inputs import read_labelled_clicks
from clicksieve.schema import CATEGORICAL_FIELDS, COUNT_KEYS
from clicksieve.sources.datasets import read_dataset

ADDRESS_KEY_SETS = {
    "ip": ("ip",),
    "ip_app": ("ip", "app"),
    "ip_app_os": ("ip", "app", "os"),
}


def approx_ip_count_features(
    spark: SparkSession, data_dir: str, error: float = 0.00001
) -> DataFrame:
    """Estimate the two highest-cardinality count features, overcounting by at most ``error`` times the row count."""
    key_sets = {name: keys for name, keys in COUNT_KEYS.items() if "ip" in keys}
    return with_estimated_counts(
        read_labelled_clicks(spark, data_dir).select("ip", "app", "click_time"),
        key_sets,
        error,
    )


def approx_heavy_ips(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find IPs that account for at least ``share`` of all clicks, as blocklist candidates that need no model."""
    return find_heavy_hitters(
        read_dataset(spark, data_dir, "train_clicks"), "ip", share
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative cardinality of IPs and composite IP keys, to size the count tables."""
    return estimate_daily_cardinalities(
        read_labelled_clicks(spark, data_dir), ADDRESS_KEY_SETS
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bins: int = PRODUCTION_FOREST.bins
) -> DataFrame:
    """Compute approximately equal-frequency bin edges for each model feature, as candidate splits for trees."""
    return compute_bin_edges(read_labelled_clicks(spark, data_dir), bins)


def approx_smote_neighbours(
    spark: SparkSession, data_dir: str, tolerance: float = 1.0
) -> DataFrame:
    """Find five approximate nearest neighbours per download, within ``1 + tolerance`` times the true distance."""
    return nearest_neighbours(
        positives(read_labelled_clicks(spark, data_dir)).select(*CATEGORICAL_FIELDS),
        tolerance=tolerance,
    )


def approx_downsample(
    spark: SparkSession, data_dir: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Keep all downloads and a Bernoulli sample of about as many negatives, independent of the storage layout."""
    return downsample_bernoulli(
        LabelledRows.of(read_labelled_clicks(spark, data_dir)), seed
    )
