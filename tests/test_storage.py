"""Tests for versioned tables, the warehouse and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clicksieve.session import map_concurrently, create_small_df
from clicksieve.sources import files
from clicksieve.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_partitions,
    materialize_narrow,
    scratch_scope,
    get_shared_folder,
)
from clicksieve.sources.tables import (
    BatchId,
    MergeOnReadTable,
    MergeRule,
    VersionedParquetTable,
)
from clicksieve.sources.warehouse import Warehouse, to_safe_folder_name
from tests.helpers import count_rows, fail_once

SUM_CLICKS_RULE = MergeRule(["key"], {"clicks": "sum(clicks)"})


def collect_sorted_ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_append_is_idempotent_for_out_of_order_batches(spark, tmp_path):
    for upload_id in (1, 2, 7, 2, 3, 1, 7, 3):
        VersionedParquetTable(spark, str(tmp_path)).append(
            spark.range(upload_id, upload_id + 1, 1, 1), BatchId.upload(upload_id)
        )
    table = VersionedParquetTable(spark, str(tmp_path))
    assert collect_sorted_ids(table.read()) == [1, 2, 3, 7]
    assert not table.holds(BatchId.upload(4)) and not table.holds(
        BatchId("another source", 1)
    )


def test_appends_are_compacted_and_track_one_offset_per_stream(spark, tmp_path):
    table = VersionedParquetTable(spark, str(tmp_path), max_parts=3)
    batch_ids = [
        BatchId("stream", batch_no).step(step_no)
        for batch_no in range(3)
        for step_no in (-5, 9, 10)
    ]
    for i, batch_id in [*enumerate(batch_ids), *enumerate(batch_ids)]:
        table.append(spark.range(i, i + 1, 1, 1), batch_id)
    assert (
        collect_sorted_ids(table.read()) == list(range(9)) and len(table.folders()) <= 3
    )
    assert json.loads(max(tmp_path.glob("_commits/*.json")).read_text())[
        "last_steps"
    ] == {"stream": [2, 10]}


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(spark, tmp_path):
    assert VersionedParquetTable(spark, str(tmp_path), "id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        VersionedParquetTable(spark, str(tmp_path)).read()


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.table("numbers").append(spark.range(1))
    with pytest.raises(ValueError, match="cannot take"):
        warehouse.table("numbers").append(spark.range(1).toDF("other"))


def test_failure_before_commit_keeps_previous_version(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    fail_once(monkeypatch, files, "create_text")
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5))
    assert collect_sorted_ids(VersionedParquetTable(spark, table.location).read()) == [
        0,
        1,
    ]
    assert collect_sorted_ids(table.replace(spark.range(3))) == [0, 1, 2]


def test_writer_deletes_only_its_own_superseded_folders(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root).table("numbers")
    other_writer.replace(spark.range(1))
    (other_writer_folder,) = other_writer.folders()
    versions = [
        (warehouse.table("numbers").replace(spark.range(n)), *other_writer.folders())
        for n in (2, 3, 4)
    ]
    assert [Path(folder).exists() for _, folder in versions] == [False, True, True]
    assert collect_sorted_ids(versions[1][0]) == [0, 1, 2]
    assert set(warehouse.unused_folders()) == {other_writer_folder, versions[1][1]}


def test_merge_sums_by_key_and_compacts_only_small_parts(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), "key long, clicks long", SUM_CLICKS_RULE, max_parts=3
    )
    table.merge(
        spark.range(20_000).selectExpr("id AS key", "1L AS clicks"),
        BatchId("history", 0),
    )
    (history_folder,) = table.folders()
    for upload_id in (1, 2, 3, 3, 4, 1):
        table.merge(
            create_small_df(spark, [(0, 10), (-upload_id, 1), (None, 2)], table.schema),
            BatchId.upload(upload_id),
        )
    assert table.folders()[0] == history_folder and len(table.folders()) <= 3
    assert tuple(table.read().agg(count("*"), F.sum("clicks")).first()) == (
        20_005,
        20_052,
    )
    keys_df = create_small_df(spark, [(0,), (0,), (None,), (-9,)], "key long")
    assert count_rows(table.read_keys(keys_df)) == {(0, 41): 1, (None, 8): 1}


def test_catalog_view_reflects_latest_table_version(spark, tmp_path):
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path}/catalog'")
    table = Warehouse(spark, str(tmp_path / "ware house"), database="dashboards").table(
        "report"
    )
    table.replace(spark.range(2))
    assert collect_sorted_ids(spark.table("dashboards.report")) == [0, 1]
    table.replace(spark.range(5, 6))
    table.append(spark.range(8, 9))
    assert collect_sorted_ids(spark.sql("SELECT id FROM dashboards.report")) == [5, 8]


def test_merge_on_read_view_has_one_row_per_key(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), database="merges").merged_table(
        "Totals", "key long, clicks long", SUM_CLICKS_RULE
    )
    for upload_id in (1, 2):
        table.merge(
            create_small_df(spark, [(0, 10), (upload_id, 1)], table.schema),
            BatchId.upload(upload_id),
        )
    assert count_rows(spark.table(table.view)) == {(0, 20): 1, (1, 1): 1, (2, 1): 1}


def test_table_names_map_to_unique_path_safe_folder_names():
    names = [
        "log",
        "Log",
        "log ",
        "../log",
        "log/",
        "lög",
        "*",
        "_",
        "a" * 300,
        "a" * 301,
    ]
    folders = [to_safe_folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert all(
        folder.replace("_", "").replace("-", "").isalnum() and len(folder) < 80
        for folder in folders
    )
    with pytest.raises(ValueError):
        to_safe_folder_name("")


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = map_concurrently(
            spark, materialize, [spark.range(3), spark.range(4)]
        )
        paths = [Path(urlparse(df.inputFiles()[0]).path) for df in scoped_dfs]
        assert all(
            path.exists()
            and path.is_relative_to(urlparse(get_shared_folder(spark)).path)
            for path in paths
        )
    assert not any(path.exists() for path in paths)
    assert collect_sorted_ids(unscoped_df) == [0, 1, 2]


def test_materialize_narrow_avoids_one_file_per_shuffle_partition(spark, configure):
    configure("spark.sql.shuffle.partitions", "300")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = materialize_narrow(spark.range(3_000).selectExpr("id % 2000 AS id").distinct())
    assert (
        collect_sorted_ids(df) == list(range(2_000))
        and len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )


def test_cluster_requires_shared_folder_setting():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: conf.get(SHARED_FOLDER_SETTING)
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_cluster_session({}))


def test_materialized_partitions_are_returned_in_numeric_order(spark):
    partitions = materialize_partitions(
        create_small_df(spark, [(10,), (9,), (-1,), (10,)], "upload_id long"),
        "upload_id",
    )
    assert [(value, collect_sorted_ids(df)) for value, df in partitions.items()] == [
        (-1, [-1]),
        (9, [9]),
        (10, [10, 10]),
    ]
