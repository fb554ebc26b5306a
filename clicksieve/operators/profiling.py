"""Click table profiling, and data quality checks for the assumptions of training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline, lit, struct

from clicksieve.functions.numbers import sum_if
from clicksieve.operators.cleaning import KEY_COLUMNS
from clicksieve.operators.copies import collapse_duplicates
from clicksieve.schema import CATEGORICAL_FIELDS, COPIES, LABEL

MAX_CODE = 65_535

# Maps each rule to a SQL predicate that matches the rows violating it.
COMMON_RULES = {
    "null_key": " OR ".join(f"{name} IS NULL" for name in KEY_COLUMNS),
    "null_channel": "channel IS NULL",
    "too_wide": " OR ".join(
        f"{name} NOT BETWEEN 0 AND {MAX_CODE}" for name in CATEGORICAL_FIELDS
    ),
}
LABEL_RULES = {
    "bad_label": f"{LABEL} IS NULL OR {LABEL} NOT IN (0, 1)",
    "time_mismatch": (
        f"({LABEL} = 1 AND (attributed_time IS NULL OR attributed_time < click_time))"
        f" OR ({LABEL} = 0 AND attributed_time IS NOT NULL)"
    ),
}


def compute_class_distribution(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per label and compute each label's ``share`` of all labelled rows."""
    class_counts = (
        clicks.filter(col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(count("*").alias("clicks"))
    )
    return class_counts.withColumn(
        "share", col("clicks") / F.sum("clicks").over(Window.partitionBy())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count, null count and exact distinct count."""
    # Grouping sets expand each row once per column, with the others null, so one aggregation deduplicates every column.
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias(COPIES)
    )
    row_count = expr(f"coalesce(sum({COPIES}), 0) div {len(df.columns)}")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(column_no).alias("column_no"),
            lit(data_type).alias("data_type"),
            row_count.alias("n_rows"),
            (row_count - sum_if(col(name).isNotNull(), col(COPIES))).alias("n_null"),
            count(name).alias("n_distinct"),
        )
        for column_no, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return value_counts.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def count_violations(clicks: DataFrame) -> DataFrame:
    """Count the ``violations`` of each applicable ``rule``, along with the table's ``n_rows``."""
    occurrences = col(COPIES)
    rules = COMMON_RULES | (LABEL_RULES if LABEL in clicks.columns else {})
    totals = collapse_duplicates(clicks).agg(
        coalesce(F.sum(occurrences), lit(0)).alias("n_rows"),
        sum_if(occurrences > 1, occurrences - 1).alias("repeated"),
        *(
            sum_if(expr(condition), occurrences).alias(rule)
            for rule, condition in rules.items()
        ),
    )
    if "click_id" not in clicks.columns:
        return _unpivot_violations(totals)
    id_totals = collapse_duplicates(clicks.select("click_id")).agg(
        coalesce(F.sum(occurrences), lit(0)).alias("n_rows"),
        sum_if(col("click_id").isNull(), occurrences).alias("null_click_id"),
        sum_if(col("click_id").isNotNull(), occurrences - 1).alias("reused_click_id"),
    )
    return _unpivot_violations(totals).unionByName(_unpivot_violations(id_totals))


def _unpivot_violations(totals: DataFrame) -> DataFrame:
    return totals.unpivot("n_rows", None, "rule", "violations").select(
        "rule", "violations", "n_rows"
    )
