"""Shared DataFrame and Spark config fixtures for the corpus tests."""

import pytest

from clicksieve.operators.lookup import BROADCAST_CELLS_SETTING
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_documents(spark):
    return corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpora.documents(spark, [])


@pytest.fixture
def as_if_large(configure):
    """Force the large-corpus code paths by disabling broadcast joins and adaptive partition coalescing."""
    configure(BROADCAST_CELLS_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
