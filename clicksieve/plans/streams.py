"""Streaming queries over a data directory. Each processes all available input, then returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clicksieve.plans.inputs import get_output_warehouse, restore_uploaded_files
from clicksieve.schema import LABEL, SCORE_LAYOUT, TRAIN_LAYOUT, UPLOAD_ID
from clicksieve.sources.datasets import dataset_glob, read_dataset, serving_model_path
from clicksieve.sources.scratch import write_partitions
from clicksieve.streaming.accumulating import (
    MIN_CLICKS_TO_BLOCK,
    MIN_FLAGGED_SHARE_TO_BLOCK,
    BlockListStream,
    CumulativeScoringStream,
)
from clicksieve.streaming.counting import AddressHourStream, ClickCountStream
from clicksieve.streaming.csv_inbox import (
    DailyQualityStream,
    ScoringFileStream,
    TrainingFileStream,
)


def stream_count_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the seven click counts as unlabelled clicks arrive. Reruns process only new files."""
    stream = ClickCountStream(get_output_warehouse(spark, output_dir))
    stream.drain(dataset_glob(data_dir, "score_clicks"))
    return stream.result()


def stream_ip_hour_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain click counts per IP, day and hour, including late-arriving data. Reruns process only new files."""
    stream = AddressHourStream(get_output_warehouse(spark, output_dir))
    stream.drain(dataset_glob(data_dir, "train_clicks"))
    return stream.result()


def stream_load_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled CSV files as they arrive, and summarize the loaded and quarantined rows per file."""
    stream = TrainingFileStream(get_output_warehouse(spark))
    stream.replay(restore_uploaded_files(spark, data_dir, TRAIN_LAYOUT).uploads)
    combined_df = stream.result().unionByName(
        stream.quarantine.read(), allowMissingColumns=True
    )
    return combined_df.groupBy(UPLOAD_ID).agg(
        count(LABEL).alias("loaded_rows"),
        count("reason").alias("rejected_rows"),
        count_if(col(LABEL) == 1).alias("downloads"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
    )


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score CSV files as they arrive, each as its own batch, publishing every file's predictions exactly once."""
    stream = ScoringFileStream(
        get_output_warehouse(spark), serving_model_path(data_dir)
    )
    stream.replay(restore_uploaded_files(spark, data_dir, SCORE_LAYOUT).uploads)
    return stream.result()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the serving model's metrics per click date as labelled files arrive, to detect when to retrain."""
    stream = DailyQualityStream(
        get_output_warehouse(spark), serving_model_path(data_dir)
    )
    stream.replay(restore_uploaded_files(spark, data_dir, TRAIN_LAYOUT).uploads)
    return stream.result()


def stream_cumulative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving uploads using cumulative counts over all uploads so far instead of per-upload counts."""
    stream = CumulativeScoringStream(
        get_output_warehouse(spark), serving_model_path(data_dir)
    )
    stream.replay(
        write_partitions(read_dataset(spark, data_dir, "score_clicks"), UPLOAD_ID)
    )
    return stream.result()


def stream_block_list(
    spark: SparkSession,
    data_dir: str,
    min_clicks: int = MIN_CLICKS_TO_BLOCK,
    min_flagged_share: float = MIN_FLAGGED_SHARE_TO_BLOCK,
) -> DataFrame:
    """Maintain the block status of every IP, blocking and unblocking it as new uploads are scored."""
    stream = BlockListStream(
        get_output_warehouse(spark),
        serving_model_path(data_dir),
        min_clicks=min_clicks,
        min_flagged_share=min_flagged_share,
    )
    stream.replay(
        write_partitions(read_dataset(spark, data_dir, "score_clicks"), UPLOAD_ID)
    )
    return stream.result().drop(UPLOAD_ID)
