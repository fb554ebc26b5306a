"""Tests for the persisted output of batch jobs, with a focus on idempotency and recovery after interruption."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from clicksieve.jobs.count_store import (
    merge_upload_counts,
    running_counts,
)
from clicksieve.jobs.scoring import (
    PREDICTIONS_TABLE,
    current_predictions,
    publish_predictions,
    score_files,
    upsert_predictions,
)
from clicksieve.jobs.training import train, train_from_files
from clicksieve.models.pipelines import RandomForest
from clicksieve.models.store import save_model
from clicksieve.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    serving_sql,
)
from clicksieve.plans.inputs import (
    read_labelled_clicks,
    load_scored_uploads,
    read_unlabelled_clicks,
)
from clicksieve.schema import PREDICTION_COLUMNS, TRAIN_LAYOUT, UPLOAD_ID
from clicksieve.sources import files
from clicksieve.sources.datasets import serving_model_path
from clicksieve.sources.scratch import materialize
from clicksieve.sources.warehouse import Warehouse
from tests.helpers import (
    assert_tables_equal,
    count_rows,
    fail_once,
    get_physical_plan,
    run_duckdb_sql,
    write_lines,
)
from tests.odd_tables import (
    HOT_IP,
    SCORE_HEADER,
    DST_GAP_TIME,
    TRAIN_HEADER,
    to_csv_lines,
    make_labelled_rows,
    make_unlabelled_rows,
)


@pytest.fixture(scope="module")
def scored(spark, odd_dir):
    return materialize(load_scored_uploads(spark, odd_dir))


def test_reloading_uploads_is_idempotent(spark, odd_dir, warehouse):
    ingestion.upload_append_export(spark, odd_dir, warehouse.root)
    rerun_report = ingestion.upload_append_export(
        spark, odd_dir, warehouse.root
    ).toArrow()
    assert_tables_equal(
        rerun_report, run_duckdb_sql(ingestion_sql.UPLOAD_APPEND_EXPORT, odd_dir)
    )
    assert warehouse.export(TRAIN_LAYOUT, "log").read().count() == 294


def test_split_assignment_is_independent_of_file_names(spark, warehouse, tmp_path):
    def get_split_assignments(*file_names):
        for file_name, seed in zip(file_names, (1, 1, 2)):
            write_lines(
                tmp_path / file_names[0] / file_name,
                to_csv_lines(TRAIN_HEADER, make_labelled_rows(150, seed)),
            )
        training_run = train_from_files(
            spark, str(tmp_path / file_names[0]), warehouse.model_location, warehouse
        )
        return count_rows(
            training_run.all_rows().select("line_no", *TRAIN_LAYOUT.fields, "role")
        )

    assert get_split_assignments("a.csv", "b.csv", "c.csv") == get_split_assignments(
        "z.csv", "upload_id=7.csv", "a.csv"
    )


def test_score_files_with_large_forest_saved_as_pipeline(
    spark, odd_dir, warehouse, tmp_path
):
    forest = train(
        read_labelled_clicks(spark, odd_dir), RandomForest(trees=50, depth=10), seed=1
    ).model
    save_model(spark, forest, warehouse.model_location)
    csv_path = write_lines(
        tmp_path / "batch.csv", to_csv_lines(SCORE_HEADER, make_unlabelled_rows(60, 1))
    )
    scored_df = score_files(
        spark, csv_path, warehouse.model_location, warehouse=warehouse
    )
    assert (
        count_rows(scored_df)
        == count_rows(forest.predict(scored_df).select(*PREDICTION_COLUMNS))
        and scored_df.count() == 60
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir", "empty_dir"])
def test_reopening_warehouse_registers_all_loaded_tables(
    spark, tmp_path, request, folder
):
    data_dir = request.getfixturevalue(folder)
    inventory = ingestion.warehouse_sql_inventory(
        spark, data_dir, str(tmp_path), database=folder
    ).toArrow()
    assert_tables_equal(
        inventory.drop("sql_name"),
        run_duckdb_sql(ingestion_sql.WAREHOUSE_CONTENTS, data_dir),
    )
    assert (
        len({name.lower() for name in inventory["sql_name"].to_pylist()})
        == inventory.num_rows
    )
    spark.sql(f"DROP DATABASE {folder} CASCADE")
    Warehouse(spark, str(tmp_path), database=folder)
    assert (
        spark.sql(f"SHOW VIEWS IN {folder}").filter("NOT isTemporary").count()
        == 3 * inventory.num_rows
    )
    assert all(
        spark.table(row["sql_name"]).count() == row["loaded_rows"]
        for row in inventory.to_pylist()
    )


def test_scoring_with_wrapped_counts(spark, odd_dir, warehouse, tmp_path):
    csv_path = write_lines(
        tmp_path / "batch.csv",
        to_csv_lines(SCORE_HEADER, [(1, HOT_IP, 1, 1, 1, 1, DST_GAP_TIME)] * 9),
    )
    for count_bits, expected in [(None, (HOT_IP, 9, 0.0)), (3, (HOT_IP, 1, 1.0))]:
        scored_df = score_files(
            spark,
            csv_path,
            serving_model_path(odd_dir),
            warehouse=warehouse,
            count_bits=count_bits,
        )
        assert count_rows(scored_df.select("ip", "ip_clicks", "prediction")) == {
            expected: 9
        }


def test_count_wrapping_impact_when_counts_overflow(spark, odd_dir):
    impact = evaluation.count_wrapping_impact(spark, odd_dir, count_bits=3).toArrow()
    assert_tables_equal(
        impact,
        run_duckdb_sql(
            evaluation_sql.COUNT_WRAPPING_IMPACT.replace("65536", "8"), odd_dir
        ),
    )
    assert sum(impact["changed_predictions"].to_pylist()) > 0


def test_interrupted_publish_does_not_affect_readers_or_retry(
    scored, warehouse, monkeypatch
):
    table = warehouse.table(PREDICTIONS_TABLE)
    old_df, new_df = (
        scored.filter(col(UPLOAD_ID) == upload_id).select(*PREDICTION_COLUMNS)
        for upload_id in (3, 4)
    )
    publish_predictions(old_df, table)
    orphaned_staging_dir = Path(
        write_lines(
            Path(table.location, "staging-of-a-killed-run", "part-0.csv"), ["click_id"]
        )
    ).parent
    fail_once(monkeypatch, files, "create_text")
    with pytest.raises(InterruptedError):
        publish_predictions(new_df, table)
    assert count_rows(table.read()) == count_rows(old_df)
    assert (
        count_rows(publish_predictions(new_df, table)) == count_rows(new_df)
        and table.read().dtypes == new_df.dtypes
    )
    assert list(Path(table.location).glob("staging*")) == [orphaned_staging_dir]


def test_upserts_are_idempotent_and_order_independent(scored, odd_dir, warehouse):
    for upload_ids in ([10], [3, 10], [4, 3]):
        upsert_predictions(
            scored.filter(col(UPLOAD_ID).isin(upload_ids)),
            current_predictions(warehouse),
        )
    expected = run_duckdb_sql(serving_sql.PREDICTIONS_UPSERT, odd_dir)
    assert_tables_equal(current_predictions(warehouse).read().toArrow(), expected)
    assert "Exchange" not in get_physical_plan(current_predictions(warehouse).read())


def test_count_merge_resumes_after_interruption(spark, odd_dir, warehouse, monkeypatch):
    fail_once(
        monkeypatch,
        files,
        "create_text",
        when=lambda spark, location, text: location.endswith("3.json"),
    )
    with pytest.raises(InterruptedError):
        features.count_tables_merge(spark, odd_dir, warehouse.root)
    merge_upload_counts(
        read_unlabelled_clicks(spark, odd_dir), running_counts(warehouse)
    )
    merged_df = features.count_tables_merge(spark, odd_dir, warehouse.root)
    assert_tables_equal(
        merged_df.toArrow(), run_duckdb_sql(features_sql.COUNT_TABLES_MERGE, odd_dir)
    )
