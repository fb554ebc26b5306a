"""Scratch storage for intermediate results in the cluster's shared folder.

DataFrames that several steps read are materialized once under ``spark.checkpoint.dir``. This truncates their
lineage, tolerates executor loss, and allows column pruning in each downstream step.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from clicksieve.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_setup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            folder = files.ManagedFolder(
                spark, tempfile.gettempdir(), "clicksieve"
            ).remove_at_exit()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    return files.unique_child_path(_get_current_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so that it does not accumulate in loops and streams."""
    with files.ManagedFolder(spark, _get_current_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that has only a few numeric columns.

    Shuffle partitions are sized for wide rows, so narrow data would produce one tiny file per partition. Unless
    AQE partition coalescing is enabled, the data is first repartitioned to one partition per core.
    """
    spark = rows.sparkSession
    coalescing_enabled = all(
        spark.conf.get(setting).lower() == "true" for setting in _COALESCING_SETTINGS
    )
    return materialize(
        rows
        if coalescing_enabled
        else rows.repartition(spark.sparkContext.defaultParallelism)
    )


def materialize_partitions(rows: DataFrame, column: str) -> dict[int, DataFrame]:
    """Partition by a non-null integer column in one pass and return a DataFrame per value, in ascending order.

    Intended for a small number of batches that are then processed sequentially. There is no shuffle, so a large
    batch stays spread over many files.
    """
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema)
    return {
        value: reader.parquet(folder)
        for value, folder in write_partitions(rows, column).items()
    }


def write_partitions(rows: DataFrame, column: str) -> dict[int, str]:
    """Write Parquet to scratch storage, partitioned by an integer column, and return the folder for each value."""
    path = scratch_path(rows.sparkSession, "batches")
    rows.withColumn("batch", rows[column]).write.partitionBy("batch").parquet(path)
    return list_partition_folders(rows.sparkSession, path, "batch")


def list_partition_folders(
    spark: SparkSession, path: str, column: str
) -> dict[int, str]:
    """Return the ``column=value`` partition folders under ``path``, keyed by integer value in ascending order."""
    prefix = f"{column}="
    values = sorted(
        int(name.removeprefix(prefix))
        for name in files.list_names(spark, path)
        if name.startswith(prefix)
    )
    return {value: f"{path}/{prefix}{value}" for value in values}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage while preserving the exact partitioning and row order, which seeded estimators depend on."""
    get_shared_folder(rows.sparkSession)
    managed_checkpoint = files.ManagedCheckpoint(rows)
    managed_checkpoint.remove_at_exit()
    return managed_checkpoint.rows


def get_application_folder(spark: SparkSession) -> str:
    """Return the scratch folder that lasts until the application exits, regardless of the active scope."""
    return _create_application_folder(spark, get_shared_folder(spark))


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_application_folder(spark)


@cache
def _create_application_folder(spark: SparkSession, parent: str) -> str:
    return files.ManagedFolder(spark, parent, "clicksieve").remove_at_exit()
