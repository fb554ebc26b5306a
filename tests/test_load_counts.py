"""Tests that a load reports exact row counts without an extra scan of its input or export."""

import pytest

from clicksieve.jobs.loading import Upload, append_upload, load_upload
from clicksieve.operators.lookup import BROADCAST_CELLS_SETTING
from clicksieve.schema import SCORE_LAYOUT
from clicksieve.sources.csv_files import read_uploads
from clicksieve.sources.warehouse import Warehouse
from tests.helpers import count_rows_read, write_lines
from tests.odd_tables import SCORE_HEADER, to_csv_lines, make_unlabelled_rows

# Synthetic CSV lines: a valid click, a click with no IP address, and a truncated line.
GOOD = "1,2,3,4,5,6,2024-04-04 10:00:00"
NO_ADDRESS = "1,,3,4,5,6,2024-04-04 10:00:00"
CUT_OFF = "1,2"


def test_load_needs_no_extra_scan_for_row_counts(spark, warehouse, tmp_path):
    lines = [*to_csv_lines(SCORE_HEADER, make_unlabelled_rows(500, seed=1)), CUT_OFF]
    upload = Upload(1, SCORE_LAYOUT, "log", write_lines(tmp_path / "clicks.csv", lines))
    # One scan each to parse, number the lines, append, quarantine, count IPs and export.
    assert (
        round(
            count_rows_read(spark, lambda: load_upload(warehouse, upload)) / len(lines)
        )
        == 6
    )


@pytest.mark.parametrize("header", [SCORE_HEADER, GOOD, ""])
def test_counts_exclude_header_when_file_spans_partitions(
    spark, tmp_path, configure, header
):
    configure("spark.sql.files.maxPartitionBytes", "100")
    configure("spark.sql.files.openCostInBytes", "0")
    configure(BROADCAST_CELLS_SETTING, "0")
    for file_name in ("monday.csv", "tuesday.csv"):
        write_lines(
            tmp_path / file_name,
            [header, *[GOOD, GOOD, "", NO_ADDRESS, " \r", CUT_OFF, SCORE_HEADER] * 4],
        )
    assert read_uploads(spark, str(tmp_path), SCORE_LAYOUT).tally() == (16, 24)


@pytest.mark.parametrize(
    ("first_line", "expected"), [(0, (3, 1)), (1, (3, 2)), (2, (4, 2))]
)
def test_chunked_upload_counts_match_valid_and_rejected_lines(
    spark, tmp_path, first_line, expected
):
    for start_line in (first_line, 10):
        write_lines(
            tmp_path / "upload_id=7" / f"first_line={start_line}" / "piece.csv",
            [GOOD, CUT_OFF, GOOD],
        )
    parsed_lines = read_uploads(spark, str(tmp_path), SCORE_LAYOUT)
    assert (
        parsed_lines.tally()
        == (parsed_lines.good().count(), parsed_lines.rejected().count())
        == expected
    )


def test_report_matches_export_with_empty_rejected_and_duplicate_input(
    spark, warehouse, tmp_path
):
    uploads = [
        ([], (0, 0, 0)),
        ([SCORE_HEADER], (0, 0, 0)),
        ([SCORE_HEADER, GOOD, GOOD, NO_ADDRESS], (2, 1, 2)),
        ([SCORE_HEADER, CUT_OFF], (0, 1, 2)),
        ([GOOD, GOOD], (1, 0, 3)),
    ]
    for upload_id, (lines, expected) in enumerate(uploads):
        csv_path = write_lines(tmp_path / f"{upload_id}.csv", lines)
        report = load_upload(
            warehouse, Upload(upload_id, SCORE_LAYOUT, "log", csv_path)
        )
        assert (report.loaded_rows, report.rejected_rows, report.table_rows) == expected
        assert warehouse.export(SCORE_LAYOUT, "log").read().count() == report.table_rows


def test_retry_of_load_interrupted_before_export_reports_counts(
    spark, warehouse, tmp_path
):
    upload = Upload(
        1,
        SCORE_LAYOUT,
        "log",
        write_lines(tmp_path / "clicks.csv", [SCORE_HEADER, GOOD, GOOD, CUT_OFF]),
    )
    append_upload(warehouse, upload)
    assert load_upload(warehouse, upload) == (1, "score", "log", 2, 1, 2)


def test_report_includes_compacted_parts_and_rows_from_other_writers(
    spark, warehouse, tmp_path
):
    csv_path = write_lines(tmp_path / "clicks.csv", [SCORE_HEADER, GOOD])
    table = warehouse.click_table(SCORE_LAYOUT, "log")
    table.max_parts = 3
    for upload_id, writer in enumerate(
        [warehouse, Warehouse(spark, warehouse.root), warehouse, warehouse], start=1
    ):
        assert (
            load_upload(
                writer, Upload(upload_id, SCORE_LAYOUT, "log", csv_path)
            ).table_rows
            == upload_id
        )
    assert (
        len(table.folders()) == 1
        and warehouse.export(SCORE_LAYOUT, "log").read().count() == 4
    )
