"""Tests that each query with a reference SQL statement returns the same result as that statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from clicksieve.plans.catalog import find_queries
from tests.helpers import assert_tables_equal

SQL_STATEMENTS = {
    name: statement
    for name, query in find_queries().items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_result_matches_sql(name, folder, result, sql):
    assert_tables_equal(result, sql(SQL_STATEMENTS[name]))
