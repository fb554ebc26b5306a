"""Tests for the state passed between boosting stages and for staged scoring, using synthetic data."""

from threading import Event

import numpy as np
import pytest

from clicksieve.jobs import experiments
from clicksieve.models import boosting
from clicksieve.models.training_set import EXAMPLE_ID, TrainingSet
from clicksieve.operators.balancing import LabelledRows
from clicksieve.schema import CATEGORICAL_FIELDS, LABEL
from tests.helpers import count_rows, to_pandas


def test_stage_receives_accumulated_margins_instead_of_previous_trees(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr(
        "id % 50 AS x", f"int(id % 50 + id % 7 > 25) AS {LABEL}"
    )
    training_set = TrainingSet.of(LabelledRows.of(df), ["x"])
    shared_states = []
    original_share = boosting._share
    monkeypatch.setattr(boosting, "ROUNDS_PER_STAGE", 12)
    monkeypatch.setattr(
        boosting,
        "_share",
        lambda session, state: shared_states.append(state)
        or original_share(session, state),
    )
    model = boosting.BoostedTrees(rounds=20).fit(training_set)
    columns = np.array(
        [
            to_pandas(training_set.examples.select(EXAMPLE_ID, "x"))
            .sort_values(EXAMPLE_ID)
            .x
        ],
        float,
    )
    assert len(shared_states) == 2 and np.array_equal(
        shared_states[1], sum(tree.apply(columns) for tree in model.trees[:12])
    )


@pytest.mark.parametrize("rounds_per_stage", [7, 20])
def test_staged_scoring_matches_full_model_scoring(
    spark, monkeypatch, rounds_per_stage
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_STAGE", rounds_per_stage)
    df = spark.range(3_000).selectExpr(
        "id % 53 AS x", "id % 47 AS y", f"int(id % 53 + id % 7 > id % 47) AS {LABEL}"
    )
    training_set = TrainingSet.of(LabelledRows.of(df), "xy")
    learner = boosting.BoostedTrees(rounds=20)
    model, scored_df = learner.fit_and_predict(training_set, lambda: df)
    expected_df = learner.fit(training_set).predict(df)
    assert (
        len(model.trees) == 20
        and scored_df.schema == expected_df.schema
        and count_rows(scored_df) == count_rows(expected_df)
    )


def test_compare_learners_overlaps_scoring_with_training_of_next_stage(
    spark, monkeypatch
):
    scoring_started = Event()
    original_grow_stage = boosting.BoostedTrees._grow_stage
    original_tree_score = boosting.tree_score

    def grow_stage_after_scoring_starts(
        learner, training_set, margins, first_round, wanted
    ):
        assert not first_round or scoring_started.wait(20)
        return original_grow_stage(learner, training_set, margins, first_round, wanted)

    monkeypatch.setattr(boosting, "ROUNDS_PER_STAGE", 12)
    monkeypatch.setattr(
        boosting,
        "tree_score",
        lambda *args, **kwargs: scoring_started.set()
        or original_tree_score(*args, **kwargs),
    )
    monkeypatch.setattr(
        boosting.BoostedTrees, "_grow_stage", grow_stage_after_scoring_starts
    )
    clicks_df = spark.range(400).selectExpr(
        *(f"id % 20 AS {field}" for field in CATEGORICAL_FIELDS),
        f"int(id % 20 < 4) AS {LABEL}",
    )
    learners = {"boosted": boosting.BoostedTrees(rounds=20)}
    (row,) = experiments.compare_learners(
        clicks_df, {"raw": experiments.unbalanced_raw}, learners
    ).collect()
    assert (row.rounds, row.n_train, row.n_test, row.hard_auc) == (20, 300, 100, 1.0)
