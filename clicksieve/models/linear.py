"""Linear classifiers fitted by Newton's method.

Spark ML has no squared hinge loss. With few features the exact Hessian is cheap, so a fit converges in a
handful of passes over the data, where a quasi-Newton solver needs dozens or hundreds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clicksieve.models.base import with_prediction
from clicksieve.models.training_set import WEIGHT, TrainingSet
from clicksieve.schema import LABEL
from clicksieve.sources.scratch import materialize, scratch_scope
from clicksieve.sources.shipping import ship_library

MAX_ITERATIONS = 100
RELATIVE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Loss:
    """A loss function. ``derivatives`` maps signed margins to the loss and its first and second derivatives."""

    derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
    penalises_intercept: bool


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def _logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    losses = np.logaddexp(0, -margins)
    error_prob = -np.expm1(-losses)
    return losses, -error_prob, error_prob * (1 - error_prob)


SQUARED_HINGE = Loss(_squared_hinge, penalises_intercept=True)
LOGISTIC = Loss(_logistic, penalises_intercept=False)


@dataclass(frozen=True)
class LinearModel:
    """The score is ``intercept + sum(coefficient * (feature - mean) * scale)``; a positive score predicts a download."""

    features: tuple[str, ...]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float
    objective: float

    @property
    def terms(self) -> dict[str, float]:
        return {
            **dict(zip(self.features, self.coefficients)),
            "intercept": self.intercept,
        }

    def predict(self, df: DataFrame) -> DataFrame:
        feature_params = zip(self.features, self.means, self.scales, self.coefficients)
        margin = sum(
            (col(name) - mean) * (scale * coefficient)
            for name, mean, scale, coefficient in feature_params
        )
        return with_prediction(df, margin + self.intercept, threshold=0.0)


@dataclass(frozen=True)
class LinearSvm:
    """A linear support vector machine with squared hinge loss."""

    cost: float = 1.0

    def fit(self, training: TrainingSet) -> LinearModel:
        return fit_linear(
            training.examples, training.features, SQUARED_HINGE, self.cost
        )


def fit_linear(
    examples: DataFrame, features: Sequence[str], loss: Loss, cost: float = 1.0
) -> LinearModel:
    """Minimise ``cost`` times the weighted loss plus half the squared L2 norm of the standardised features' coefficients.

    ``examples`` must contain the feature, label and ``weight`` columns, and is scanned twice.
    """
    means, scales = _compute_scaling_stats(examples, features)
    design_df = examples.select(
        *(
            ((col(name) - mean) * scale).alias(name)
            for name, mean, scale in zip(features, means, scales)
        ),
        lit(1.0).alias("intercept"),
        (2.0 * col(LABEL) - 1).alias("sign"),
        (col(WEIGHT) * float(cost)).alias(WEIGHT),
    )
    penalty_mask = np.array([*(1.0 for _ in features), loss.penalises_intercept])
    with scratch_scope(examples.sparkSession):
        (*coefficients, intercept), objective = _minimise(
            materialize(_pack_blocks(design_df)), loss, penalty_mask
        )
    return LinearModel(
        tuple(features), means, scales, coefficients, intercept, objective
    )


def _minimise(
    blocks_df: DataFrame, loss: Loss, penalty_mask: np.ndarray
) -> tuple[list[float], float]:
    """Return the optimal coefficients and objective value, halving any Newton step that does not lower the objective."""
    best_coefs = np.zeros(len(penalty_mask))
    best_objective = np.inf
    step = np.zeros(len(penalty_mask))
    for _ in range(MAX_ITERATIONS):
        trial_coefs = best_coefs + step
        total_loss, gradient, hessian = _sum_derivatives(blocks_df, loss, trial_coefs)
        objective = total_loss + (penalty_mask * trial_coefs**2).sum() / 2
        if objective >= best_objective:
            step /= 2
            continue
        best_coefs = trial_coefs
        best_objective = objective
        gradient += penalty_mask * trial_coefs
        step = -np.linalg.solve(hessian + np.diag(penalty_mask), gradient)
        if -gradient @ step <= RELATIVE_TOLERANCE * objective:
            return best_coefs.tolist(), float(objective)
    raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} passes")


def _compute_scaling_stats(
    examples: DataFrame, features: Sequence[str]
) -> tuple[list[float], list[float]]:
    """Return each feature's unweighted mean and inverse population standard deviation (0 for a constant feature)."""
    agg_exprs = [
        f"struct(avg({name}), if(min({name}) = max({name}), 0, 1 / stddev_pop({name})))"
        for name in features
    ]
    means, scales = zip(*examples.selectExpr(*agg_exprs).first())
    return list(means), list(scales)


def _pack_blocks(df: DataFrame) -> DataFrame:
    """Serialise each Arrow batch into a compressed ``block``, to avoid converting every row for Python on each pass."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: map(as_block, batches), "block binary")


def as_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(
                block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _sum_derivatives(
    blocks_df: DataFrame, loss: Loss, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Aggregate the weighted loss, gradient and Hessian over all rows. Each task emits fixed-size partial sums."""
    num_coefs = len(coefficients)
    ship_library(blocks_df.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_coefs + num_coefs**2)
        for batch in unpack_blocks(batches):
            *columns, signs, weights = (column.to_numpy() for column in batch.columns)
            inputs = np.vstack(columns)
            losses, first_derivs, second_derivs = loss.derivatives(
                signs * (coefficients @ inputs)
            )
            hessian = (inputs * (weights * second_derivs)) @ inputs.T
            sums += np.concatenate(
                [
                    [weights @ losses],
                    inputs @ (weights * signs * first_derivs),
                    hessian.ravel(),
                ]
            )
        yield pa.record_batch([np.arange(len(sums)), sums], names=["position", "value"])

    totals_df = (
        blocks_df.mapInArrow(compute_partial_sums, "position bigint, value double")
        .groupBy("position")
        .sum("value")
    )
    sums = np.array([value for _, value in sorted(totals_df.collect())])
    return (
        sums[0],
        sums[1 : 1 + num_coefs],
        sums[1 + num_coefs :].reshape(num_coefs, num_coefs),
    )
