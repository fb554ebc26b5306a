"""Tests for nearest-neighbour search against a brute-force baseline, and for SMOTE oversampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from clicksieve.operators.balancing import LabelledRows
from clicksieve.plans.estimates import approx_smote_neighbours
from clicksieve.plans.sampling import smote_balance
from clicksieve.plans.sampling_sql import SMOTE_NEIGHBOURS
from clicksieve.plans.shared_sql import LABELLED_CLICKS
from clicksieve.schema import CATEGORICAL_FIELDS, LABEL
from tests.helpers import count_rows, to_pandas, run_duckdb_sql
from tests.odd_tables import LARGEST_NUMBER

POINT_COLUMNS = list(CATEGORICAL_FIELDS)
NEIGHBOUR_COLUMNS = [f"n_{name}" for name in CATEGORICAL_FIELDS]

draw = random.Random(1)
POINT_SETS = {
    "one row": [(1, 1)],
    "three rows": [(0, 0), (0, 0), (3, 4)],
    "grid of ties": [(x, y) for x in range(15) for y in range(15)],
    "hot point": [(5, 5)] * 200
    + [(draw.randrange(20), draw.randrange(20)) for _ in range(400)],
    "far clusters": [
        (draw.choice([0, 10**6]) + draw.randrange(30), int(draw.paretovariate(0.4)))
        for _ in range(400)
    ],
    "huge codes": [
        (LARGEST_NUMBER - draw.randrange(90), draw.randrange(3)) for _ in range(150)
    ]
    + [(0, 1), (-5, 0)],
}


def brute_force_neighbours(points: list[tuple]) -> list[tuple]:
    neighbours = []
    for point, count in sorted(Counter(points).items()):
        by_distance = sorted(
            (sum((a - b) ** 2 for a, b in zip(point, other)), other) for other in points
        )
        for rank, (squared_distance, other) in enumerate(by_distance[1:6], start=1):
            neighbours.append(
                (
                    *point,
                    rank,
                    count,
                    *other,
                    pytest.approx(math.sqrt(squared_distance)),
                )
            )
    return neighbours


def test_approximate_neighbours_are_input_rows_with_high_recall(spark, any_dir):
    approx = to_pandas(approx_smote_neighbours(spark, any_dir))
    exact = run_duckdb_sql(SMOTE_NEIGHBOURS, any_dir).to_pandas()
    assert count_rows(approx[[*POINT_COLUMNS, "neighbour_no", "copies"]]) == count_rows(
        exact[[*POINT_COLUMNS, "neighbour_no", "copies"]]
    )
    assert np.allclose(
        approx.distance,
        np.linalg.norm(
            approx[POINT_COLUMNS].to_numpy() - approx[NEIGHBOUR_COLUMNS].to_numpy(),
            axis=1,
        ),
    )
    point_stats = exact.groupby(POINT_COLUMNS).agg(
        copies=("copies", "max"), reach=("distance", "max")
    )
    for pair, pair_count in count_rows(
        approx[POINT_COLUMNS + NEIGHBOUR_COLUMNS]
    ).items():
        assert pair_count <= point_stats.copies[pair[4:]] - (pair[:4] == pair[4:])
    assert (
        approx.distance <= approx.join(point_stats.reach, on=POINT_COLUMNS).reach + 1e-9
    ).mean() >= 0.9


def test_smote_interpolates_between_positive_and_one_of_five_nearest_neighbours(
    spark, any_dir
):
    balanced_pdf = to_pandas(smote_balance(spark, any_dir))
    real = balanced_pdf[~balanced_pdf.synthetic]
    synthetic = balanced_pdf[balanced_pdf.synthetic]
    clicks = run_duckdb_sql(
        f"SELECT {', '.join(CATEGORICAL_FIELDS)}, {LABEL} FROM {LABELLED_CLICKS}",
        any_dir,
    )
    assert (
        count_rows(real[[*POINT_COLUMNS, LABEL]]) == count_rows(clicks)
        and real.base.isna().all()
        and real.neighbour.isna().all()
    )
    assert balanced_pdf[LABEL].mean() == 0.5 and (synthetic[LABEL] == 1).all()

    base = np.stack(synthetic.base)
    neighbour = np.stack(synthetic.neighbour)
    valid_pairs = count_rows(
        run_duckdb_sql(SMOTE_NEIGHBOURS, any_dir).select(
            POINT_COLUMNS + NEIGHBOUR_COLUMNS
        )
    )
    assert set(map(tuple, np.hstack([base, neighbour]))) <= valid_pairs.keys()
    direction = (neighbour - base).astype(float)
    offset = synthetic[POINT_COLUMNS].to_numpy() - base
    is_nonzero = direction.any(axis=1)
    fractions = (offset * direction).sum(axis=1)[is_nonzero] / (direction**2).sum(
        axis=1
    )[is_nonzero]
    assert (
        np.allclose(
            offset[is_nonzero], fractions[:, None] * direction[is_nonzero], atol=1e-6
        )
        and not offset[~is_nonzero].any()
    )
    assert abs(
        np.sort(fractions) - np.linspace(0, 1, len(fractions))
    ).max() < 2 / math.sqrt(len(fractions))
