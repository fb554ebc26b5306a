"""Small input tables covering edge cases and invalid rows. All data, including the malformed lines, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_CODE_FIELDS = [(name, pa.int64()) for name in ("ip", "app", "device", "os", "channel")]
_TIMESTAMP_TYPE = pa.timestamp("us")
_LABELLED_FIELDS = [
    *_CODE_FIELDS,
    ("click_time", _TIMESTAMP_TYPE),
    ("attributed_time", _TIMESTAMP_TYPE),
    ("is_attributed", pa.int32()),
]
_LINE_FIELDS = [
    ("upload_id", pa.int64()),
    ("line_no", pa.int64()),
    ("line", pa.string()),
]

SCHEMAS = {
    "train_clicks": _LABELLED_FIELDS,
    "train_sample": _LABELLED_FIELDS,
    "score_clicks": [
        ("click_id", pa.int64()),
        *_CODE_FIELDS,
        ("click_time", _TIMESTAMP_TYPE),
        ("upload_id", pa.int64()),
    ],
    "train_lines": _LINE_FIELDS,
    "score_lines": _LINE_FIELDS,
    "uploads": [
        ("upload_id", pa.int64()),
        *((name, pa.string()) for name in ("mode", "file_path", "table_name")),
        ("submitted_at", _TIMESTAMP_TYPE),
    ],
    "saved_forest": [
        ("tree_no", pa.int64()),
        ("node_no", pa.int64()),
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("download_share", pa.float64()),
    ],
}

TRAIN_HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
SCORE_HEADER = "click_id,ip,app,device,os,channel,click_time"

HOT_IP = 2**31 + 5
LARGEST_NUMBER = 10**18 - 1

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

# The second tree is a single leaf. An IP with few clicks and a high app code scores exactly 0.5.
FOREST_NODES = [
    (0, 1, "ip_clicks", 4.0, 0.5),
    (0, 2, "leaf", 0.0, 0.75),
    (0, 3, "hour", 2.5, 0.25),
    (0, 6, "leaf", 0.0, 0.0),
    (0, 7, "leaf", 0.0, 0.375),
    (1, 1, "leaf", 0.0, 0.5),
    (2, 1, "app", 2.0, 0.5),
    (2, 2, "leaf", 0.0, 0.875),
    (2, 3, "leaf", 0.0, 0.25),
]

MALFORMED_TRAIN_LINES = [
    "",
    " \r",
    "\t",
    ",,,,,,,",
    TRAIN_HEADER,
    '"7", 1 ,"1","2","3","2024-03-10 02:30:00 UTC","","01"\r',
    "007,0,0,0,0,2024-02-29 23:59:59.999999,soon,1",
    f"{LARGEST_NUMBER},1,70000,2,3,0001-01-01 00:00:00,,0",
    "7,1,1,2,3,1582-10-10 12:00:00,9999-12-31 23:59:59.5,0",
    f"{LARGEST_NUMBER + 1},1,1,2,3,2024-03-01 10:00:00,,0",
    "-7,1,1,2,3,2024-03-01 10:00:00,,0",
    "7,+1,1,2,3,2024-03-01 10:00:00,,0",
    "7,1,١٢,2,3,2024-03-01 10:00:00,,0",
    "7,1,1,2\r2,3,2024-03-01 10:00:00,,0",
    "7,1,1,2,3.0,2024-03-01 10:00:00,,0",
    "7,1,1,2,3,2023-02-29 10:00:00,,0",
    "7,1,1,2,3,2024-03-01 24:00:00,,0",
    "7,1,1,2,3,2024-03-01 10:00:00,,2",
    "7,1,1,2,3,2024-03-01 10:00:00,0",
    f"7,1,1,2,{'timed out ' * 2000},2024-03-01 10:00:00,,0",
]
MALFORMED_SCORE_LINES = [
    "\r",
    SCORE_HEADER,
    ' "1" ,70000,1,1,2,3,2024-03-10 02:30:00.000001 UTC\r',
    ",7,1,1,2,3,2024-04-01 10:00:00",
    "1,7,1,1,2,3,2024-04-01T10:00:00",
    "1,7,1,1,2,3,2024-04-01 10:00:00.1234567",
    '1,"7,1",1,2,3,2024-04-01 10:00:00,',
    "1,7,1",
]


def make_labelled_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate valid labelled clicks, a third of them identical. Low app codes have a high download rate."""
    rng = random.Random(seed)
    rows = [(HOT_IP, 9, 1, 3, 7, DST_GAP_TIME, None, 0)] * (num_rows // 3)
    while len(rows) < num_rows:
        day = rng.choice(
            [
                datetime(2024, 2, 27),
                datetime(2024, 2, 29),
                datetime(2024, 3, 10),
                datetime(2024, 3, 27),
            ]
        )
        click_time = day + timedelta(
            seconds=rng.randrange(4 * 3600), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        app = rng.randrange(10)
        label = int(rng.random() < (0.8 if app < 2 else 0.02))
        codes = (
            rng.randrange(60),
            app,
            rng.choice([0, 1, 1, 1, 70_000]),
            rng.randrange(4),
            rng.randrange(9),
        )
        rows.append(
            (
                *codes,
                click_time,
                click_time + timedelta(minutes=5) if label else None,
                label,
            )
        )
    rng.shuffle(rows)
    return rows


def make_unlabelled_rows(num_rows: int, seed: int) -> list[tuple]:
    """Generate valid unlabelled clicks with duplicate click IDs within and across calls."""
    rng = random.Random(seed)
    return [
        (1 if row[0] == HOT_IP else rng.randrange(num_rows), *row[:6])
        for row in make_labelled_rows(num_rows, seed)
    ]


def to_csv_lines(header: str, rows: list[tuple]) -> list[str]:
    return [
        header,
        *(
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    positive_row = (7, 1, 1, 2, 3, DST_GAP_TIME, DST_GAP_TIME, 1)
    edge_case_rows = [
        *_make_null_variants(positive_row),
        *[positive_row] * 8,
        *[(None,) * 8] * 2,
        *((*positive_row[:7], label) for label in (0, 2, -1)),
        (*positive_row[:6], DST_GAP_TIME - timedelta(microseconds=1), 1),
        (LARGEST_NUMBER, 0, 2**40, 0, 0, datetime(2023, 12, 31, 23, 59, 59), None, 1),
        (-1, -1, -1, -1, -1, datetime(1969, 12, 31, 23, 59, 59, 500_000), None, 0),
    ]
    unlabelled_rows = [
        (*row, upload_id)
        for upload_id in (3, 4, 10)
        for row in make_unlabelled_rows(40 * upload_id, upload_id)
    ]
    train_files = {
        20: to_csv_lines(TRAIN_HEADER, make_labelled_rows(200, 20))
        + MALFORMED_TRAIN_LINES,
        22: to_csv_lines(
            '"Größe",a b,A B,,os,"time",when,label\r', make_labelled_rows(90, 22)
        ),
        25: [TRAIN_HEADER],
        27: ["", "no clicks today", ""],
        30: to_csv_lines("7,1,1,2,3,2024-03-01 10:00:00,,0", make_labelled_rows(9, 30)),
    }
    score_files = {
        19: to_csv_lines(SCORE_HEADER, make_unlabelled_rows(60, 19))
        + MALFORMED_SCORE_LINES,
        21: to_csv_lines(SCORE_HEADER, make_unlabelled_rows(45, 21)),
        23: to_csv_lines(SCORE_HEADER, make_unlabelled_rows(12, 23)),
        24: to_csv_lines(SCORE_HEADER, make_unlabelled_rows(6, 24)),
        26: to_csv_lines("click_id,ip", [(1, 2), (3, None)]),
        28: to_csv_lines(SCORE_HEADER, make_unlabelled_rows(3, 28)),
    }
    submissions = [
        (3, "Online", "log"),
        (4, None, None),
        (10, "", "log"),
        (19, "Online", "log"),
        (20, "Offline", "log"),
        (21, "Online", "log"),
        (22, "Offline", "log"),
        (23, None, "../Log "),
        (24, "online", "log"),
        (25, "Offline", "log"),
        (26, "Online", "受信箱"),
        (27, "Offline", "new"),
        (28, "Offline", "log"),
        (30, "Offline", ""),
    ]
    return {
        "train_clicks": make_labelled_rows(900, 1) + edge_case_rows,
        "train_sample": make_labelled_rows(450, 2) + edge_case_rows,
        "score_clicks": unlabelled_rows
        + [(*row, 6) for row in _make_null_variants((1, *positive_row[:6]))],
        "train_lines": _to_archive_rows(train_files),
        "score_lines": _to_archive_rows(score_files),
        "uploads": [
            (upload_id, mode, None, table, DST_GAP_TIME)
            for upload_id, mode, table in [*submissions, (6, "Online", "log")]
        ],
        "saved_forest": FOREST_NODES,
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _make_null_variants(row: tuple) -> list[tuple]:
    return [(*row[:index], None, *row[index + 1 :]) for index in range(len(row))]


def _to_archive_rows(files: dict[int, list[str]]) -> list[tuple]:
    rows = [
        (upload_id, line_no, line)
        for upload_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    random.Random(0).shuffle(rows)
    return rows
