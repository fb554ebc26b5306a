"""Summary statistics for the loaded click tables, queried through their SQL views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clicksieve.schema import Layout
from clicksieve.session import map_concurrently, create_small_df
from clicksieve.sources.warehouse import Warehouse

INVENTORY_SCHEMA = """
    layout string, table_name string, sql_name string, loaded_rows bigint, rejected_rows bigint,
    first_click timestamp_ntz, last_click timestamp_ntz, ips bigint, top_ip bigint, top_ip_clicks bigint
"""


def describe_tables(
    warehouse: Warehouse, tables: Iterable[tuple[Layout, str]]
) -> DataFrame:
    """Return one summary row per click table.

    The warehouse must have a catalog database. Ties for ``top_ip`` are broken by the lowest IP.
    """
    spark = warehouse.spark

    def describe_table(table: tuple[Layout, str]) -> tuple:
        layout, name = table
        view = warehouse.click_table(layout, name).view
        loaded_count, *time_range = spark.sql(
            f"SELECT count(*), min(click_time), max(click_time) FROM {view}"
        ).first()
        rejected_count = spark.table(warehouse.quarantine(layout, name).view).count()
        ip_stats_df = spark.table(
            warehouse.address_counts(layout, name).view
        ).selectExpr(
            "count(*)", "min(struct(-clicks, ip)).ip", "coalesce(max(clicks), 0)"
        )
        return (
            layout.name,
            name,
            view,
            loaded_count,
            rejected_count,
            *time_range,
            *ip_stats_df.first(),
        )

    return create_small_df(
        spark, map_concurrently(spark, describe_table, tables), INVENTORY_SCHEMA
    )
