"""Tests that streams process data exactly once when restarted after a failure partway through a micro-batch."""

from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from clicksieve.plans import ingestion_sql, streams_sql
from clicksieve.schema import UPLOAD_ID
from clicksieve.sources import files
from clicksieve.sources.datasets import serving_model_path
from clicksieve.sources.warehouse import Warehouse
from clicksieve.streaming.accumulating import BlockListStream, CumulativeScoringStream
from clicksieve.streaming.counting import AddressHourStream, ClickCountStream
from clicksieve.streaming.csv_inbox import (
    DailyQualityStream,
    ScoringFileStream,
    TrainingFileStream,
)
from tests.helpers import assert_tables_equal, count_rows, run_duckdb_sql, write_lines
from tests.odd_tables import DST_GAP_TIME, make_edge_case_tables, write_table

ROWS_BY_TABLE = make_edge_case_tables()


def make_chunk_writer(table_name):
    """Return a writer that delivers a table in two chunks, ignoring upload boundaries and event time."""
    return lambda inbox, no: write_table(
        inbox / f"{no}.parquet", table_name, ROWS_BY_TABLE[table_name][no::2]
    )


def deliver_uploads(inbox, no):
    for upload_id in [(3,), (4, 6, 10)][no]:
        rows = [row for row in ROWS_BY_TABLE["score_clicks"] if row[-1] == upload_id]
        write_table(inbox / f"{upload_id}.parquet", "score_clicks", rows)


def make_csv_file_writer(table_name):
    """Return a writer that delivers complete CSV files out of upload ID order."""

    def write_files(inbox, no):
        for upload_id in sorted(
            {row[0] for row in ROWS_BY_TABLE[table_name]}, reverse=True
        )[no::2]:
            lines = [
                line
                for line_upload_id, _, line in sorted(ROWS_BY_TABLE[table_name])
                if line_upload_id == upload_id
            ]
            write_lines(inbox / f"upload_id={upload_id}.csv", lines)

    return write_files


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Run a stream over two input batches, failing and restarting it after the first table commits the second batch."""
    original_create_text = files.create_text

    def commit_and_fail(*args):
        monkeypatch.setattr(files, "create_text", original_create_text)
        original_create_text(*args)
        raise InterruptedError("stopped by the test")

    def run(write_batch, stream_cls, *args):
        def run_stream():
            stream = stream_cls(Warehouse(spark, str(tmp_path / "warehouse")), *args)
            stream.drain(str(tmp_path / "inbox"))
            return stream

        write_batch(tmp_path / "inbox", 0)
        run_stream()
        write_batch(tmp_path / "inbox", 1)
        monkeypatch.setattr(files, "create_text", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
        return run_stream()

    return run


def test_click_counts_match_sql_after_restart(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(make_chunk_writer("score_clicks"), ClickCountStream)
    assert_tables_equal(
        stream.result().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_COUNT_TABLES, odd_dir),
    )


def test_late_clicks_update_hourly_counts(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(make_chunk_writer("train_clicks"), AddressHourStream)
    assert_tables_equal(
        stream.result().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_IP_HOUR_COUNTS, odd_dir),
    )


def test_every_line_is_stored_exactly_once(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(make_csv_file_writer("train_lines"), TrainingFileStream)
    assert count_rows(stream.result()) == count_rows(
        run_duckdb_sql(ingestion_sql.PARSE_TRAIN_FILES, odd_dir).drop("line_no")
    )
    expected_rejected = run_duckdb_sql(
        f"{ingestion_sql.REJECTED_LINES} AND layout = 'train'", odd_dir
    )
    assert count_rows(stream.quarantine.read().drop("source_file")) == count_rows(
        expected_rejected
    )


def test_every_file_is_scored_once_as_its_own_batch(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(
        make_csv_file_writer("score_lines"),
        ScoringFileStream,
        serving_model_path(odd_dir),
    )
    assert_tables_equal(
        stream.result().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_SCORE_FILES, odd_dir),
    )
    assert stream.quarantine.read().count() == 8


def test_late_files_update_daily_quality_metrics(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(
        make_csv_file_writer("train_lines"),
        DailyQualityStream,
        serving_model_path(odd_dir),
    )
    assert_tables_equal(
        stream.result().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_DAILY_QUALITY, odd_dir),
    )


def test_cumulative_counts_match_sql_after_restart(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(
        deliver_uploads, CumulativeScoringStream, serving_model_path(odd_dir)
    )
    assert_tables_equal(
        stream.result().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_CUMULATIVE_FEATURES, odd_dir),
    )


def test_block_list_matches_sql_after_restart(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(
        deliver_uploads, BlockListStream, serving_model_path(odd_dir)
    )
    assert_tables_equal(
        stream.result().drop(UPLOAD_ID).toArrow(),
        run_duckdb_sql(streams_sql.STREAM_BLOCK_LIST, odd_dir),
    )


def test_backlog_is_processed_incrementally_in_upload_order(
    warehouse, odd_dir, tmp_path
):
    for upload_id, chunk_index in product((3, 4, 6, 10), (0, 1)):
        rows = [row for row in ROWS_BY_TABLE["score_clicks"] if row[-1] == upload_id][
            chunk_index::2
        ]
        write_table(
            tmp_path / "inbox" / f"[{chunk_index}] {upload_id}%.parquet",
            "score_clicks",
            rows,
        )
    stream = CumulativeScoringStream(warehouse, serving_model_path(odd_dir))
    stream.bytes_per_step = 1
    stream.drain(str(tmp_path / "inbox"))
    assert_tables_equal(
        stream.result().toArrow(),
        run_duckdb_sql(streams_sql.STREAM_CUMULATIVE_FEATURES, odd_dir),
    )
    assert len(stream.predictions.folders()) >= 3


def test_upload_split_across_micro_batches_loses_no_clicks(run_with_a_stop, odd_dir):
    stream = run_with_a_stop(
        make_chunk_writer("score_clicks"), BlockListStream, serving_model_path(odd_dir)
    )
    expected = run_duckdb_sql(streams_sql.STREAM_BLOCK_LIST, odd_dir).select(
        ["ip", "clicks"]
    )
    assert count_rows(stream.result().select("ip", "clicks")) == count_rows(expected)


def test_running_stream_blocks_then_unblocks_ip(warehouse, odd_dir, tmp_path):
    stream = BlockListStream(
        warehouse, serving_model_path(odd_dir), min_clicks=3, min_flagged_share=0.75
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = stream.watch(str(inbox), interval="200 milliseconds")
    block_list_rows = []
    try:
        for upload_id, apps in enumerate([(9, 9, 9, 1), (1,)], start=1):
            rows = [(1, 7, app, 1, 1, 1, DST_GAP_TIME, upload_id) for app in apps]
            write_table(tmp_path / "draft.parquet", "score_clicks", rows)
            (tmp_path / "draft.parquet").rename(inbox / f"{upload_id}.parquet")
            query.processAllAvailable()
            block_list_rows += count_rows(stream.result().drop(UPLOAD_ID))
    finally:
        query.stop()
    assert block_list_rows == [(7, 4, 3, True, 1), (7, 5, 3, False, 1)]
