"""Tests for reading uploads with line numbers, exporting tables to CSV, and loading files with schema inference."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from clicksieve.jobs.type_detection import (
    MALFORMED_LINES_TABLE,
    load_with_detected_types,
    upload_table_name,
)
from clicksieve.operators.lookup import BROADCAST_CELLS_SETTING
from clicksieve.plans.ingestion import table_export_csv
from clicksieve.schema import SCORE_LAYOUT, TRAIN_LAYOUT
from clicksieve.sources.csv_files import read_lines, read_uploads
from clicksieve.sources.datasets import read_dataset
from tests.helpers import count_rows, get_physical_plan, write_lines
from tests.odd_tables import (
    SCORE_HEADER,
    TRAIN_HEADER,
    to_csv_lines,
    make_unlabelled_rows,
)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "0")
    uploads = {
        5: [f"line {index}" * (index % 7) for index in range(300)],
        8: ["only line"],
        9: ["x" * 3000, "", "last"],
    }
    for upload_id, lines in uploads.items():
        write_lines(tmp_path / f"upload_id={upload_id}.csv", lines)
    expected = [
        (upload_id, *line)
        for upload_id, lines in uploads.items()
        for line in enumerate(lines, start=1)
    ]
    assert sorted(count_rows(read_lines(spark, str(tmp_path))).elements()) == expected


@pytest.mark.parametrize("broadcast_cells", ["0", "1000"])
def test_reading_numbered_lines_does_not_shuffle(
    spark, tmp_path, configure, broadcast_cells
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_CELLS_SETTING, broadcast_cells)
    csv_path = write_lines(
        tmp_path / "clicks.csv",
        to_csv_lines(SCORE_HEADER, make_unlabelled_rows(9, seed=1)),
    )
    valid_df = read_uploads(spark, csv_path, SCORE_LAYOUT).good()
    assert "hashpartitioning" not in get_physical_plan(valid_df)
    assert sorted(count_rows(valid_df.select("line_no")).elements()) == list(
        zip(range(2, 11))
    )


def test_arbitrarily_named_files_get_distinct_upload_ids(spark, tmp_path):
    rows = make_unlabelled_rows(9, seed=1)
    csv_path = Path(
        write_lines(tmp_path / "monday clicks.csv", to_csv_lines(SCORE_HEADER, rows))
    )
    (tmp_path / "tuesday.csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    valid_df = read_uploads(spark, str(tmp_path), SCORE_LAYOUT).good()
    assert sorted(count_rows(valid_df.select("upload_id")).values()) == [9, 9]
    assert count_rows(valid_df.drop("upload_id")) == {
        (line_no, *row): 2 for line_no, row in enumerate(rows, start=2)
    }


def test_export_writes_headers_and_replaces_previous_export(
    spark, data_dir, odd_dir, warehouse, configure
):
    table_export_csv(spark, data_dir, warehouse.root)
    configure("spark.sql.files.maxRecordsPerFile", "400")
    table_export_csv(spark, odd_dir, warehouse.root)
    export = warehouse.export(TRAIN_LAYOUT, "train_clicks")
    (export_dir,) = export.folders()
    assert [
        path.read_text().partition("\n")[0] for path in Path(export_dir).glob("*.csv")
    ] == [TRAIN_HEADER] * 3
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert count_rows(export.read()) == count_rows(
        read_dataset(spark, odd_dir, "train_clicks")
    )


def test_stored_table_uses_inferred_schema(spark, tmp_path, warehouse):
    # Synthetic input with colliding column names and a line with too few fields.
    lines = ["id,Id,,seen.at", "1,7,a,2024-04-01 10:00:00 UTC", '2, x ,"",', "3,8", ""]
    write_lines(tmp_path / "in" / "upload_id=4.csv", lines)
    write_lines(tmp_path / "in" / "upload_id=6.csv", ["only,header"])
    load_with_detected_types(read_lines(spark, str(tmp_path / "in")), warehouse)
    loaded_df = warehouse.table(upload_table_name(4)).read()
    assert loaded_df.dtypes == [
        ("id", "bigint"),
        ("Id_2", "string"),
        ("column_3", "string"),
        ("seen.at", "timestamp_ntz"),
    ]
    assert set(count_rows(loaded_df)) == {
        (1, "7", "a", datetime(2024, 4, 1, 10)),
        (2, "x", None, None),
    }
    assert count_rows(warehouse.table(MALFORMED_LINES_TABLE).read()) == {
        (4, 4, "3,8"): 1
    }
    assert warehouse.table(upload_table_name(6)).read().columns == ["only", "header"]


def test_missing_file_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_uploads(spark, str(tmp_path / "absent.csv"), SCORE_LAYOUT)
