"""Test helpers for collecting and comparing results."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def count_rows(data: DataFrame | pa.Table | pd.DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    if isinstance(data, pd.DataFrame):
        return Counter(data.itertuples(index=False, name=None))
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_duckdb_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding error."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _expand_list_columns(actual), _expand_list_columns(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _expand_list_columns(table: pa.Table) -> pa.Table:
    """Expand each column of equal-length lists into one column per position, since list columns cannot be sorted."""
    for field in table.schema:
        if pa.types.is_list(field.type):
            for position, values in enumerate(
                zip(*table[field.name].to_pylist(), strict=True)
            ):
                table = table.append_column(
                    f"{field.name}[{position}]", pa.array(values)
                )
            table = table.drop(field.name)
    return table


def hard_auc(scored_pdf: pd.DataFrame) -> float:
    """The mean of the shares of positives and of negatives that are predicted right."""
    return (
        (scored_pdf.prediction == scored_pdf.is_attributed)
        .groupby(scored_pdf.is_attributed)
        .mean()
        .mean()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from storage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path)


def fail_once(monkeypatch, target, name: str, when=lambda *args: True) -> None:
    """Patch a function to raise on the first call that matches ``when``, simulating a job crash at that point."""
    original = getattr(target, name)

    def failing_wrapper(*args, **kwargs):
        if when(*args):
            monkeypatch.setattr(target, name, original)
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)
