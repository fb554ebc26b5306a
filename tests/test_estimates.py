"""Tests that compare sketch-based estimates with exact results."""

import math

import numpy as np
import pytest

from clicksieve.operators.lookup import BROADCAST_CELLS_SETTING
from clicksieve.operators.sketches import find_heavy_hitters
from clicksieve.plans import estimates
from clicksieve.plans.shared_sql import LABELLED_CLICKS, with_features
from clicksieve.schema import MODEL_FEATURES
from tests.helpers import count_rows, to_pandas, run_duckdb_sql


@pytest.mark.parametrize("error", [0.00001, 0.01])
def test_approx_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, any_dir, error
):
    approx_pdf = to_pandas(estimates.approx_ip_count_features(spark, any_dir, error))
    clicks = run_duckdb_sql(
        f"SELECT ip, app, click_time FROM {LABELLED_CLICKS}", any_dir
    )
    assert count_rows(approx_pdf[["ip", "app", "click_time"]]) == count_rows(clicks)
    assert (
        approx_pdf.ip_app_comb_clicks <= approx_pdf.ip_clicks
    ).all() and approx_pdf.ip_clicks.max() <= len(approx_pdf)
    for count_col, key_cols in {
        "ip_clicks": ["ip"],
        "ip_app_comb_clicks": ["ip", "app"],
    }.items():
        key_stats = approx_pdf.groupby(key_cols)[count_col].agg(["min", "max", "size"])
        overcount = key_stats["max"] - key_stats["size"]
        assert (key_stats["min"] == key_stats["max"]).all() and (overcount >= 0).all()
        assert (overcount <= math.ceil(error * len(approx_pdf))).mean() >= 0.99


def test_estimates_match_when_sketch_is_too_large_to_broadcast(
    spark, odd_dir, configure
):
    broadcast_result = count_rows(
        estimates.approx_ip_count_features(spark, odd_dir, error=0.1)
    )
    configure(BROADCAST_CELLS_SETTING, "0")
    assert (
        count_rows(estimates.approx_ip_count_features(spark, odd_dir, error=0.1))
        == broadcast_result
    )


def test_approx_heavy_ips_are_within_error_bounds(spark, any_dir):
    exact = (
        run_duckdb_sql("SELECT ip FROM train_clicks WHERE ip IS NOT NULL", any_dir)
        .to_pandas()
        .ip.value_counts()
    )
    approx_pdf = to_pandas(estimates.approx_heavy_ips(spark, any_dir)).set_index("ip")
    total = exact.sum()
    assert (
        set(exact.index[exact >= 0.001 * total])
        <= set(approx_pdf.index)
        <= set(exact.index[exact >= 0.0005 * total])
    )
    assert (
        abs(approx_pdf.clicks - exact[approx_pdf.index]) <= math.ceil(0.0005 * total)
    ).all()
    assert (approx_pdf.total_clicks == total).all()


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 WHEN id % 4 = 0 THEN -3 ELSE id END AS ip"
    approx_pdf = to_pandas(
        find_heavy_hitters(
            spark.range(0, 200_000, 1, 7).selectExpr(ip_expr), "ip", share=0.01
        )
    )
    assert dict(zip(approx_pdf.ip, approx_pdf.clicks)) == {
        -1: pytest.approx(2_000, abs=500),
        -3: pytest.approx(50_000, abs=500),
    }


def test_approx_key_cardinality_is_close_to_exact(spark, any_dir):
    clicks_pdf = run_duckdb_sql(
        f"SELECT *, click_time::DATE AS day FROM {LABELLED_CLICKS}", any_dir
    ).to_pandas()
    approx_pdf = to_pandas(estimates.approx_key_cardinality(spark, any_dir))
    assert len(approx_pdf) == 3 * clicks_pdf.day.nunique()
    for row in approx_pdf.itertuples():
        keys = clicks_pdf[row.key_set.split("_")]
        daily_keys = keys[clicks_pdf.day == row.click_date]
        cumulative_keys = keys[clicks_pdf.day <= row.click_date]
        assert row.clicks == len(daily_keys)
        assert row.day_keys == pytest.approx(
            len(daily_keys.drop_duplicates()), rel=0.05, abs=2
        )
        assert row.keys_to_date == pytest.approx(
            len(cumulative_keys.drop_duplicates()), rel=0.05, abs=2
        )


def test_bin_edges_match_exact_quantiles(spark, any_dir):
    features = run_duckdb_sql(with_features(LABELLED_CLICKS), any_dir)
    ranks = {
        edge_no: -(-edge_no * features.num_rows // 500) for edge_no in range(1, 500)
    }
    sorted_values = {name: np.sort(features[name]) for name in MODEL_FEATURES}
    expected = {
        (name, edge_no, sorted_values[name][rank - 1]): 1
        for name in MODEL_FEATURES
        for edge_no, rank in ranks.items()
    }
    assert count_rows(estimates.approx_feature_bins(spark, any_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_ip_count_features,
        estimates.approx_heavy_ips,
        estimates.approx_key_cardinality,
        estimates.approx_feature_bins,
        estimates.approx_smote_neighbours,
        estimates.approx_downsample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
