"""End-to-end CLI tests, from training on a labelled file to generating a block list."""

import json

import pytest

from clicksieve.cli import main
from clicksieve.plans.catalog import find_queries
from clicksieve.sources.datasets import serving_model_path
from tests.helpers import write_lines
from tests.odd_tables import (
    HOT_IP,
    SCORE_HEADER,
    TRAIN_HEADER,
    to_csv_lines,
    make_labelled_rows,
    make_unlabelled_rows,
)


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args) -> str:
        main(["--warehouse", warehouse.root, *map(str, args)])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def batch(tmp_path):
    return write_lines(
        tmp_path / "inbox" / "batch.csv",
        to_csv_lines(SCORE_HEADER, make_unlabelled_rows(90, seed=2)),
    )


def test_train_score_block_and_export(run, batch, tmp_path):
    train_path = write_lines(
        tmp_path / "log.csv",
        to_csv_lines(TRAIN_HEADER, make_labelled_rows(300, seed=1)),
    )
    run("train", train_path, tmp_path / "model", "--strict")
    assert "published 90 predictions" in run("score", batch, tmp_path / "model")
    assert str(HOT_IP) in run("block", "--size", 1)
    run("export", "predictions", tmp_path / "out")
    assert (
        sum(
            len(path.read_text().splitlines()) - 1
            for path in (tmp_path / "out").glob("*.csv")
        )
        == 90
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("export", "predictions", tmp_path / "inbox")


def test_load_and_submit_append_to_same_table(run, batch, odd_dir):
    assert json.loads(run("load", 1, "score", batch, "My inbox"))["table_rows"] == 90
    result = json.loads(
        run(
            "submit",
            2,
            "Online",
            batch,
            "My inbox",
            "--initial-model",
            serving_model_path(odd_dir),
        )
    )
    assert (result["status"], result["action"], result["input_rows"]) == (
        "done",
        "scored",
        180,
    )
    (superseded_export,) = run("unused").splitlines()
    assert "/exports/score/my_inbox-" in superseded_export


def test_watch_once_and_detect(run, batch, odd_dir, warehouse, tmp_path):
    assert "prediction" in run(
        "watch",
        "score",
        tmp_path / "inbox",
        "--model",
        serving_model_path(odd_dir),
        "--once",
    )
    assert warehouse.table("file_predictions").read().count() == 90
    assert "timestamp_ntz" in run("detect", batch)


def test_queries_are_listed_and_accept_parameters(run, odd_dir):
    listing = run("queries")
    assert all(
        name in listing and query.__doc__ in listing
        for name, query in find_queries().items()
    )
    table_lines = [
        line
        for line in run("run", "approx_heavy_ips", odd_dir, "share=0.3").splitlines()
        if line.startswith("|")
    ]
    assert len(table_lines) == 2 and str(HOT_IP) in table_lines[1]
