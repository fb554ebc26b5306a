"""IP block lists and summaries of scored clicks. A click is flagged when it is predicted not to lead to a download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from clicksieve.functions.numbers import safe_divide, sum_if
from clicksieve.operators.lookup import join_unique
from clicksieve.operators.ranking import top_n_rows
from clicksieve.schema import LABEL, PREDICTION, SCORE
from clicksieve.sources.scratch import materialize


def count_clicks_by_ip(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count total (``clicks``) and ``flagged`` clicks per IP."""
    return scored_df.groupBy("ip", *group_cols).agg(
        count("*").alias("clicks"), _count_flagged()
    )


def block_list(scored_df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` IPs with the most flagged clicks. Ties go to the IP with fewer total clicks."""
    sort_order = [desc("flagged"), "clicks", "ip"]
    top_ips_df = top_n_rows(
        count_clicks_by_ip(scored_df).filter(col("flagged") > 0), sort_order, size
    )
    rank_no = row_number().over(Window.orderBy(*sort_order)).cast("bigint")
    ranked_df = top_ips_df.select("ip", rank_no.alias("rank_no"), "clicks", "flagged")
    return ranked_df.withColumn("flagged_share", safe_divide("flagged", "clicks"))


def compute_blocking_impact(
    scored_df: DataFrame, labelled_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compute the labelled clicks that would be blocked and the downloads lost for each block list size.

    Shorter lists are prefixes of the longest one, so a single pass over the labelled data covers all sizes.
    """
    max_size = max(sizes)
    ranks_df = materialize(block_list(scored_df, max_size).select("ip", "rank_no"))
    clicks_df = join_unique(labelled_df, ranks_df, ["ip"], max_size).selectExpr(
        "rank_no", "0 AS ips", "1 AS clicks", LABEL
    )
    combined_df = clicks_df.unionByName(
        ranks_df.selectExpr("rank_no", "1 AS ips", "0 AS clicks", f"0 AS {LABEL}")
    )
    impact_structs = []
    for size in sizes:
        ips, blocked, lost = (
            sum_if(col("rank_no") <= size, col(name))
            for name in ("ips", "clicks", LABEL)
        )
        impact_structs.append(
            struct(
                lit(size).cast("bigint").alias("list_size"),
                ips.alias("listed_ips"),
                blocked.alias("blocked_clicks"),
                lost.alias("lost_downloads"),
                safe_divide(blocked, F.sum("clicks")).alias("blocked_share"),
                safe_divide(lost, F.sum(LABEL)).alias("lost_share"),
            )
        )
    return combined_df.agg(array(*impact_structs).alias("lists")).select(
        inline("lists")
    )


def summarize_predictions(scored_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate clicks, distinct IPs, flagged clicks and mean probability for each value of each dimension.

    Pre-aggregating by IP gives exact distinct counts and spreads skewed values across tasks.
    """
    stack_args = ", ".join(f"{i}, {name}" for i, name in enumerate(dimensions))
    stacked_df = scored_df.selectExpr(
        "*", f"stack({len(dimensions)}, {stack_args}) AS (no, dimension_value)"
    )
    per_ip_df = stacked_df.groupBy("no", "dimension_value", "ip").agg(
        count("*").alias("clicks"), _count_flagged(), F.sum(SCORE).alias(SCORE)
    )
    totals_df = per_ip_df.groupBy("no", "dimension_value").agg(
        count("*").alias("ips"),
        *(F.sum(name).alias(name) for name in ("clicks", "flagged", SCORE)),
    )
    return totals_df.select(
        lit(list(dimensions))[col("no")].alias("dimension"),
        "dimension_value",
        "clicks",
        "ips",
        "flagged",
        safe_divide("flagged", "clicks").alias("flagged_share"),
        safe_divide(SCORE, "clicks").alias("mean_probability"),
    )


def _count_flagged() -> Column:
    return count_if(col(PREDICTION) == 0).alias("flagged")
