"""Exploratory data analysis: profiling, data quality, class imbalance, feature signal and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators.delays import compute_download_delays
from clicksieve.operators.distributions import compute_download_rates, compute_drift
from clicksieve.operators.profiling import (
    compute_class_distribution,
    count_violations,
    profile_columns,
)
from clicksieve.operators.stacking import union_with_source
from clicksieve.plans.inputs import read_labelled_clicks, read_unlabelled_clicks
from clicksieve.schema import UPLOAD_ID
from clicksieve.sources.datasets import dataset_path, read_dataset

LABELLED_TABLES = ("train_clicks", "train_sample")
CLICK_TABLES = (*LABELLED_TABLES, "score_clicks")


def click_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of each click table: stored data type, null count and distinct count."""
    profiles = {
        name: profile_columns(spark.read.parquet(dataset_path(data_dir, name)))
        for name in CLICK_TABLES
    }
    return union_with_source("table_name", profiles)


def click_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each click table that violate each validation rule for training and scoring."""
    reports = {
        name: count_violations(read_dataset(spark, data_dir, name))
        for name in CLICK_TABLES
    }
    return union_with_source("table_name", reports)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each labelled table."""
    distributions = {
        name: compute_class_distribution(read_dataset(spark, data_dir, name))
        for name in LABELLED_TABLES
    }
    return union_with_source("table_name", distributions)


def download_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the download rate per bucket of each model feature, to assess which features are predictive."""
    return compute_download_rates(read_labelled_clicks(spark, data_dir))


def download_delay_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize click-to-download delay per channel, to detect attribution fraud and estimate when labels are final."""
    return compute_download_delays(read_labelled_clicks(spark, data_dir), by="channel")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each upload's feature drift from the training data. Counts drift most, as they grow with batch size."""
    return compute_drift(
        read_labelled_clicks(spark, data_dir),
        read_unlabelled_clicks(spark, data_dir),
        by=UPLOAD_ID,
    )
