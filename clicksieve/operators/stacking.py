"""Helpers for unioning the results of several runs into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames like ``union_all``, with a leading column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
