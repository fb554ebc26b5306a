"""Filters that select valid clicks for feature computation, training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicksieve.schema import LABEL, OPTIONAL_FIELD

# Features group by these columns, so a click with a null in any of them cannot be counted.
KEY_COLUMNS = ("ip", "app", "device", "os", "click_time")


def filter_countable_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks whose key columns are all non-null. The channel and label may be null."""
    return _drop_nulls(clicks, KEY_COLUMNS)


def filter_complete_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with no nulls except in the download time and, if labelled, a label of 0 or 1."""
    non_null_df = _drop_nulls(
        clicks, tuple(name for name in clicks.columns if name != OPTIONAL_FIELD)
    )
    return (
        non_null_df.filter(col(LABEL).between(0, 1))
        if LABEL in clicks.columns
        else non_null_df
    )


def positives(clicks: DataFrame) -> DataFrame:
    """Return clicks that led to a download."""
    return clicks.filter(col(LABEL) == 1)


def negatives(clicks: DataFrame) -> DataFrame:
    """Return clicks that did not lead to a download."""
    return clicks.filter(col(LABEL) == 0)


def _drop_nulls(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    # Unlike ``dropna``, separate null checks are pushed down to the Parquet scan.
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
