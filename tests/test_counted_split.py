"""Tests for the train/test split on synthetic clicks that are mostly duplicates."""

from clicksieve.jobs import experiments
from clicksieve.models.pipelines import LogisticRegression
from clicksieve.operators import tickets
from clicksieve.operators.splitting import train_test_split
from clicksieve.schema import CATEGORICAL_FIELDS, LABEL
from tests.helpers import count_rows


def make_duplicate_clicks(spark):
    field_exprs = (
        f"if(id < 15000, 0, nullif(id % 5, {index})) AS {field}"
        for index, field in enumerate(CATEGORICAL_FIELDS)
    )
    return spark.range(20_000).selectExpr(*field_exprs, f"int(id % 50 = 4) AS {LABEL}")


def test_count_based_split_matches_row_based_split(spark):
    row_split, count_split = (
        train_test_split(make_duplicate_clicks(spark), 27, as_counts=as_counts)
        for as_counts in (False, True)
    )
    assert (count_split.total_rows, count_split.test_rows) == (20_000, 5_000)
    assert count_rows(count_split.downsampled().rows) == count_rows(
        row_split.downsampled().rows
    )


def test_compare_learners_on_raw_features_materializes_only_distinct_clicks(
    spark, monkeypatch
):
    clicks_df = make_duplicate_clicks(spark).fillna(9)
    materialized_counts = []
    original_materialize = tickets.materialize
    monkeypatch.setattr(
        tickets,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or original_materialize(df),
    )
    (row,) = experiments.compare_learners(
        clicks_df, {"raw": experiments.downsample_raw}, {"line": LogisticRegression()}
    ).collect()
    assert materialized_counts == [clicks_df.distinct().count()] and row.n_test == 5_000
