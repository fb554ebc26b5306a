"""Load uploaded files into user-specified tables and export those tables."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clicksieve.operators.parsing import ParsedLines
from clicksieve.schema import LINE_NO, Layout
from clicksieve.session import map_concurrently, run_concurrently
from clicksieve.sources import files
from clicksieve.sources.csv_files import read_uploads
from clicksieve.sources.scratch import scratch_scope
from clicksieve.sources.tables import BatchId
from clicksieve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


class Upload(NamedTuple):
    upload_id: int
    layout: Layout
    table_name: str
    csv_location: str


class LoadReport(NamedTuple):
    """Summary of a load. ``table_rows`` is the row count of the export written after the load."""

    upload_id: int
    layout: str
    table_name: str
    loaded_rows: int
    rejected_rows: int
    table_rows: int


def append_lines(
    warehouse: Warehouse, lines: ParsedLines, table_name: str, batch: BatchId
) -> None:
    """Append valid rows to the table, update its per-IP counts and quarantine rejected rows. Idempotent per batch."""
    valid_count, _ = lines.tally()
    ip_counts_df = lines.good().groupBy("ip").agg(count("*").alias("clicks"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.click_table(lines.layout, table_name).append(
            lines.good().drop(LINE_NO), batch, valid_count
        ),
        lambda: warehouse.quarantine(lines.layout, table_name).append(
            lines.rejected(), batch
        ),
        lambda: warehouse.address_counts(lines.layout, table_name).merge(
            ip_counts_df, batch
        ),
    )


def export_table(warehouse: Warehouse, layout: Layout, table_name: str) -> DataFrame:
    """Export a full click table as CSV in its layout, overwriting the previous export, and return the exported rows."""
    clicks = warehouse.click_table(layout, table_name).read().select(*layout.fields)
    return warehouse.export(layout, table_name).replace(clicks)


def append_upload(warehouse: Warehouse, upload: Upload) -> tuple[int, int]:
    """Idempotently append a CSV file to its table and return the valid and rejected row counts."""
    upload_id, layout, table_name, csv_location = upload
    with scratch_scope(warehouse.spark):
        lines = read_uploads(warehouse.spark, csv_location, layout, upload_id)
        append_lines(warehouse, lines, table_name, BatchId.upload(upload_id))
        loaded_count, rejected_count = lines.tally()
    logger.info(
        "upload %d: loaded %d rows into %r, rejected %d",
        upload_id,
        loaded_count,
        table_name,
        rejected_count,
    )
    return loaded_count, rejected_count


def load_upload(warehouse: Warehouse, upload: Upload) -> LoadReport:
    """Append a CSV file to its table and export the updated table. Reruns only return the original report."""
    upload_id, layout, table_name, _ = upload
    report_path = warehouse.receipt_location(layout, table_name, upload_id)
    if files.exists(warehouse.spark, report_path):
        return LoadReport(**json.loads(files.read_text(warehouse.spark, report_path)))
    loaded_count, rejected_count = append_upload(warehouse, upload)
    export_table(warehouse, layout, table_name)
    # Exports are atomic and have one line per table row, so the table's row count matches the export's.
    table_rows = warehouse.click_table(layout, table_name).count()
    report = LoadReport(
        upload_id, layout.name, table_name, loaded_count, rejected_count, table_rows
    )
    files.create_text(warehouse.spark, report_path, json.dumps(report._asdict()))
    return report


def load_uploads(
    warehouse: Warehouse,
    uploads: Iterable[Upload],
    load_fn: Callable[[Warehouse, Upload], Result] = load_upload,
) -> list[Result]:
    """Load uploads concurrently across tables, and in ascending upload ID order within each table."""
    uploads_by_table = defaultdict(list)
    for upload in sorted(uploads, key=lambda upload: upload.upload_id):
        uploads_by_table[upload.layout, upload.table_name].append(upload)
    results = map_concurrently(
        warehouse.spark,
        lambda table_uploads: [load_fn(warehouse, upload) for upload in table_uploads],
        uploads_by_table.values(),
    )
    return [result for table_results in results for result in table_results]
