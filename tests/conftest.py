"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clicksieve.plans.catalog import find_queries
from clicksieve.session import build_session
from clicksieve.sources.warehouse import Warehouse
from tests import odd_tables
from tests.helpers import run_duckdb_sql

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    # The suite runs thousands of tiny jobs, which finish faster with JIT optimisation limited.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    """Provide a local session that retries a failed task once, to mimic a cluster."""
    session = build_session("local[*,2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Return the supplied dataset's directory, at a scale factor with enough downloads to evaluate a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates, extreme values and malformed lines."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty except the deployed model."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("empty"), {"saved_forest": odd_tables.FOREST_NODES}
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(spark, request):
    """Run the queries for a module's selected tests in a thread pool, since each mostly waits on very short jobs.

    The module's ``QUERY_OPTIONS`` are passed to every query.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    )

    def run_query(name, data_path):
        return find_queries()[name](
            spark, data_path, **getattr(request.module, "QUERY_OPTIONS", {})
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, folder): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for name, folder in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, name, folder):
    """Return the result of query ``name`` on dataset ``folder``. The test must be parametrized with both."""
    return running_queries[name, folder].result()


@pytest.fixture
def sql(request, folder):
    """Return a function that runs SQL in DuckDB on the dataset given by the test's ``folder`` parameter."""
    return lambda query: run_duckdb_sql(query, request.getfixturevalue(folder))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
