"""Tests that feature generation for the train and test splits shares scans of the click log."""

import pytest
from pyspark.sql.functions import array

from clicksieve.functions.calendar import time_fields
from clicksieve.jobs.experiments import EXPERIMENT_SEED
from clicksieve.jobs.training import PRODUCTION_SEED, PreparedClicks
from clicksieve.operators.balancing import ClassBalanceError
from clicksieve.operators.splitting import ROLE, TEST, TRAIN, train_test_split
from clicksieve.plans import sampling
from clicksieve.plans.inputs import read_labelled_clicks
from clicksieve.schema import TIME_FIELDS, CATEGORICAL_FIELDS, LABEL, MODEL_FEATURES
from tests.helpers import count_rows, count_rows_read

NUM_CLICKS = 2_000


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """Write a click log with a unique IP per click, so a per-IP count table has as many rows as the log."""
    output_dir = tmp_path_factory.mktemp("log")
    spark.range(NUM_CLICKS).selectExpr(
        "id AS ip",
        *(f"1L AS {name}" for name in CATEGORICAL_FIELDS),
        "timestamp_ntz'2024-03-01' AS click_time",
        "CAST(NULL AS timestamp_ntz) AS attributed_time",
        f"int(id % 100 = 0) AS {LABEL}",
    ).write.parquet(str(output_dir / "train_clicks.parquet"))
    return str(output_dir)


def test_both_feature_sets_are_written_from_a_single_join(spark, log_dir, warehouse):
    rows_read = count_rows_read(
        spark, lambda: sampling.balanced_feature_sets(spark, log_dir, warehouse.root)
    )
    # Five scans to split, four to count and two to join. The feature sets (just over 25% of the log) add less than one.
    assert rows_read // NUM_CLICKS == 11


def test_feature_sets_preserve_split_assignment_with_nulls_and_duplicates(
    spark, odd_dir, warehouse
):
    prepared = PreparedClicks.of(read_labelled_clicks(spark, odd_dir), PRODUCTION_SEED)
    expected = count_rows(
        prepared.features.attach(prepared.split.rows).select(
            array(*MODEL_FEATURES), LABEL, ROLE
        )
    )
    assert (
        count_rows(sampling.balanced_feature_sets(spark, odd_dir, warehouse.root))
        == expected
    )
    for role in (TRAIN, TEST):
        actual = count_rows(warehouse.table(f"{role}_set").read())
        assert actual == {
            row: count for row, count in expected.items() if row[-1] == role
        }


def test_empty_log_raises_and_writes_no_feature_sets(spark, empty_dir, warehouse):
    with pytest.raises(ClassBalanceError, match="0 positives and 0 negatives"):
        sampling.balanced_feature_sets(spark, empty_dir, warehouse.root)
    assert (
        not warehouse.table("train_set").folders()
        and not warehouse.table("test_set").folders()
    )


def test_splits_are_filtered_once_for_all_count_features(spark, log_dir):
    rows_read = count_rows_read(
        spark, lambda: sampling.alt_features_by_side(spark, log_dir).toArrow()
    )
    # Five scans to split, one to select train/test rows and one for unused rows. The per-split counts add one more.
    assert rows_read // NUM_CLICKS == 8


def test_per_split_features_preserve_split_assignment_with_nulls_and_duplicates(
    spark, odd_dir
):
    split = train_test_split(
        read_labelled_clicks(spark, odd_dir), EXPERIMENT_SEED
    ).downsampled()
    columns = ["ip", *CATEGORICAL_FIELDS, *TIME_FIELDS, LABEL, ROLE]
    expected_df = split.rows.withColumns(time_fields(TIME_FIELDS)).select(columns)
    assert count_rows(
        sampling.alt_features_by_side(spark, odd_dir).select(columns)
    ) == count_rows(expected_df)


def test_per_split_features_raise_on_empty_log(spark, empty_dir):
    with pytest.raises(ClassBalanceError, match="0 positives and 0 negatives"):
        sampling.alt_features_by_side(spark, empty_dir)
