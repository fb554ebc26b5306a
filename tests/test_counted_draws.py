"""Tests for upsampling with per-row sample counts, using synthetic clicks."""

import pytest

from clicksieve.operators import balancing
from clicksieve.operators.cleaning import negatives, positives
from clicksieve.operators.copies import collapse_duplicates
from clicksieve.operators.lookup import BROADCAST_CELLS_SETTING
from clicksieve.schema import LABEL
from tests.helpers import count_rows


@pytest.mark.parametrize("broadcast_cells", ["0", "1000"])
def test_upsample_joins_one_row_per_positive_and_matches_row_level_sampling(
    spark, monkeypatch, configure, broadcast_cells
):
    configure(BROADCAST_CELLS_SETTING, broadcast_cells)
    clicks_df = spark.range(30_010).selectExpr(
        "if(id < 6, NULL, id % 3) AS app", f"int(id < 10) AS {LABEL}"
    )
    sampled_df = balancing.sample_with_replacement(
        collapse_duplicates(positives(clicks_df)),
        clicks_df.columns,
        10,
        30_000,
        seed=27,
    )
    join_input_counts = []
    original_join = balancing.join_unique
    monkeypatch.setattr(
        balancing,
        "join_unique",
        lambda df, *args: join_input_counts.append(df.count())
        or original_join(df, *args),
    )
    upsampled = balancing.upsample(balancing.LabelledRows.of(clicks_df), seed=27)
    assert count_rows(upsampled.rows) == count_rows(negatives(clicks_df)) + count_rows(
        sampled_df.select(clicks_df.columns)
    )
    assert join_input_counts == [10]
