"""Tests for exact splits and class balancing: sample sizes, uniformity and independence from storage layout."""

import logging
import math
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from clicksieve.operators.balancing import LabelledRows, downsample_bernoulli, upsample
from clicksieve.operators.copies import (
    ROW_INDEX,
    expand_duplicates,
    expand_with_row_index,
)
from clicksieve.operators.splitting import k_fold_split, train_test_split
from clicksieve.operators.tickets import TICKET, sample_exact, find_nth_random_key
from clicksieve.plans import estimates, sampling
from clicksieve.plans.shared_sql import FEATURE_LIST, LABELLED_CLICKS, with_features
from clicksieve.schema import IP_COUNT_KEYS, TIME_FIELDS, CATEGORICAL_FIELDS, LABEL
from clicksieve.session import create_small_df
from clicksieve.sources.datasets import read_dataset
from tests.helpers import count_rows, to_pandas, run_duckdb_sql
from tests.odd_tables import HOT_IP


def filter_by_label(row_counts: Counter, label: int) -> Counter:
    return Counter(
        {row: count for row, count in row_counts.items() if row[-1] == label}
    )


def test_holdout_split_samples_exact_quarter_uniformly_and_writes_two_tables(
    spark, any_dir, warehouse
):
    result_df = sampling.holdout_split(spark, any_dir, warehouse.root)
    clicks = count_rows(run_duckdb_sql("FROM train_clicks", any_dir))
    assert count_rows(result_df.drop("side")) == clicks
    test_counts, train_counts = (
        count_rows(warehouse.table(name).read()) for name in ("test_side", "train_side")
    )
    assert (
        test_counts.total() == math.ceil(clicks.total() / 4)
        and test_counts + train_counts == clicks
    )
    result_pdf = to_pandas(result_df)
    for group_key in (
        result_pdf.click_time.dt.date,
        result_pdf.is_attributed,
        result_pdf.ip == HOT_IP,
    ):
        group_stats = (
            (result_pdf.side == "test").groupby(group_key).agg(["sum", "size"])
        )
        assert (
            abs(group_stats["sum"] - group_stats["size"] / 4)
            <= 3 * np.sqrt(group_stats["size"])
        ).all()


@pytest.mark.parametrize(
    ("total", "share", "held_out"),
    [(0, 0.25, 0), (1, 0.25, 1), (11, 0.25, 3), (100, 0.07, 7)],
)
def test_identical_rows_are_split_exactly(spark, total, share, held_out):
    split = train_test_split(
        spark.range(total).select(lit(1).alias("ip")), seed=27, test_share=share
    )
    assert count_rows(split.rows.select("role")) == +Counter(
        {("test",): held_out, ("train",): total - held_out}
    )


def test_split_is_deterministic_under_task_retries(spark, odd_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    clicks_df = read_dataset(spark, odd_dir, "train_clicks")
    flaky_df = clicks_df.repartition(3).mapInArrow(fail_first_attempt, clicks_df.schema)
    assert count_rows(train_test_split(flaky_df, seed=27).rows) == count_rows(
        train_test_split(clicks_df, seed=27).rows
    )


@pytest.mark.parametrize("n", [0, 1, 77, 199, 200])
def test_cutoff_is_exact_for_skewed_random_keys(spark, n):
    random_keys = [i**8 for i in range(200)]
    cutoff = find_nth_random_key(
        create_small_df(spark, zip(random_keys), f"{TICKET} long"),
        n,
        len(random_keys),
        slices=16,
    )
    assert sum(key <= cutoff for key in random_keys) == n


def test_exact_sample_is_unchanged_when_prefilter_keeps_too_few_rows(spark):
    df = spark.range(1000)
    baseline, fallback = (
        count_rows(sample_exact(df, 100, 1000, seed=27, deviations=deviations))
        for deviations in (6, -6)
    )
    assert baseline == fallback and baseline.total() == 100


def test_folds_cover_every_row_once_with_larger_folds_first(spark):
    folds = k_fold_split(
        spark.range(11).select((col("id") % 2).alias("ip")), folds=3, seed=1
    )
    test_counts = [count_rows(fold.test.select("ip")) for fold in folds]
    assert (
        [counts.total() for counts in test_counts]
        == [fold.test_rows for fold in folds]
        == [4, 4, 3]
    )
    assert sum(test_counts, Counter()) == {(0,): 6, (1,): 5}


def test_expanded_duplicates_are_numbered_consecutively_across_chunks(spark):
    counts_df = create_small_df(
        spark, [(1, 1), (2, 4), (None, 13), (3, 50)], "ip long, copies long"
    )
    expected = {
        (ip, i): 1 for ip, count in counts_df.collect() for i in range(1, count + 1)
    }
    assert count_rows(expand_duplicates(counts_df, copies_per_run=4)) == expected
    assert count_rows(expand_with_row_index(counts_df, ["ip"]).select(ROW_INDEX)) == {
        (i,): 1 for i in range(68)
    }


def test_downsampling_keeps_all_positives_and_samples_days_proportionally(
    spark, any_dir
):
    clicks = count_rows(run_duckdb_sql(LABELLED_CLICKS, any_dir))
    result = count_rows(sampling.downsample_majority(spark, any_dir))
    negatives = filter_by_label(clicks, 0)
    sampled = filter_by_label(result, 0)
    assert filter_by_label(result, 1) == filter_by_label(clicks, 1)
    assert (
        sampled.total() == filter_by_label(clicks, 1).total() and sampled <= negatives
    )
    sampled_per_day = Counter(row[5].date() for row in sampled.elements())
    for day, count in Counter(row[5].date() for row in negatives.elements()).items():
        expected = count * sampled.total() / negatives.total()
        assert abs(sampled_per_day[day] - expected) <= 3 + 6 * math.sqrt(expected)


def test_upsampling_samples_positives_independently(spark, any_dir):
    clicks = count_rows(run_duckdb_sql(LABELLED_CLICKS, any_dir))
    result = count_rows(sampling.upsample_minority(spark, any_dir))
    positives = filter_by_label(clicks, 1)
    sampled = filter_by_label(result, 1)
    assert filter_by_label(result, 0) == filter_by_label(clicks, 0)
    assert (
        sampled.total() == filter_by_label(clicks, 0).total()
        and sampled.keys() <= positives.keys()
    )
    expected = np.array(list(positives.values())) * sampled.total() / positives.total()
    z_scores = (np.array([sampled[row] for row in positives]) - expected) / np.sqrt(
        expected
    )
    assert 0.75 < z_scores.std() < 1.25 and abs(z_scores).max() < 5


@pytest.mark.parametrize(
    "query", [sampling.downsample_majority, sampling.upsample_minority]
)
def test_balancing_logs_actual_class_counts(spark, odd_dir, caplog, query):
    with caplog.at_level(logging.INFO, "clicksieve"):
        label_counts = count_rows(query(spark, odd_dir).select(LABEL))
    assert (
        f"after balancing: {label_counts[1,]} positives and {label_counts[0,]} negatives"
        in caplog.messages
    )


def test_bernoulli_downsampling_is_roughly_balanced_and_independent_of_file_name(
    spark, any_dir, tmp_path
):
    clicks = count_rows(run_duckdb_sql(LABELLED_CLICKS, any_dir))
    result = count_rows(estimates.approx_downsample(spark, any_dir))
    positives = filter_by_label(clicks, 1)
    assert filter_by_label(result, 1) == positives and result <= clicks
    assert abs(filter_by_label(result, 0).total() - positives.total()) <= 5 * math.sqrt(
        positives.total()
    )
    (tmp_path / "train_clicks.parquet").mkdir()
    shutil.copyfile(
        f"{any_dir}/train_clicks.parquet",
        tmp_path / "train_clicks.parquet" / "renamed.parquet",
    )
    assert count_rows(estimates.approx_downsample(spark, str(tmp_path))) == result


@pytest.mark.parametrize(("positives", "kept"), [(0, 0), (6, 10)])
def test_bernoulli_downsampling_with_zero_or_majority_positives(spark, positives, kept):
    clicks_df = spark.range(10).withColumn(LABEL, (col("id") < positives).cast("int"))
    assert downsample_bernoulli(LabelledRows.of(clicks_df), seed=27).count() == kept


def test_feature_sets_use_counts_from_full_click_log(spark, odd_dir, warehouse):
    result_df = sampling.balanced_feature_sets(spark, odd_dir, warehouse.root)
    vectors_sql = f"SELECT [{FEATURE_LIST}]::DOUBLE[], {LABEL} FROM {with_features(LABELLED_CLICKS)}"
    assert count_rows(result_df.drop("role")) == count_rows(
        run_duckdb_sql(vectors_sql, odd_dir)
    )
    role_counts = count_rows(result_df.select("role", LABEL))
    assert (
        role_counts["train", 0] == role_counts["train", 1] > 0
        and ("unused", 1) not in role_counts
    )
    assert warehouse.table("test_set").read().count() == math.ceil(
        role_counts.total() / 4
    )
    assert warehouse.table("train_set").read().count() == 2 * role_counts["train", 1]


def test_count_features_do_not_leak_across_splits(spark, odd_dir):
    features_pdf = to_pandas(sampling.alt_features_by_side(spark, odd_dir))
    time_exprs = ", ".join(f"{name}(click_time)" for name in TIME_FIELDS)
    clicks = run_duckdb_sql(
        f"SELECT ip, {', '.join(CATEGORICAL_FIELDS)}, {time_exprs}, {LABEL} FROM {LABELLED_CLICKS}",
        odd_dir,
    )
    assert count_rows(
        features_pdf[["ip", *CATEGORICAL_FIELDS, *TIME_FIELDS, LABEL]]
    ) == count_rows(clicks)
    used_pdf = features_pdf[features_pdf.role != "unused"]
    for name, keys in IP_COUNT_KEYS.items():
        assert (
            used_pdf[name] == used_pdf.groupby(["role", *keys]).ip.transform("size")
        ).all()
        assert features_pdf[name].notna().sum() == len(used_pdf)
