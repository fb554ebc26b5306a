"""Sparse feature matrices and an L-BFGS optimiser for fitting linear models to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPARSE_SCHEMA = "feature_nos array<int>, feature_values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        flat_indices, counts = np.unique(rows * width + columns, return_counts=True)
        return cls(
            flat_indices // width,
            flat_indices % width,
            counts.astype(float),
            height,
            width,
        )

    @classmethod
    def from_arrow(cls, table: pa.Table, width: int) -> SparseRows:
        """Build a matrix from an Arrow table with the ``SPARSE_SCHEMA`` columns."""
        rows = np.repeat(
            np.arange(table.num_rows),
            pc.list_value_length(table["feature_nos"]).to_numpy(),
        )
        columns, values = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("feature_nos", "feature_values")
        )
        return cls(rows, columns.astype(np.intp), values, table.num_rows, width)

    def to_arrow(self) -> list[pa.Array]:
        """Return the matrix as Arrow arrays matching ``SPARSE_SCHEMA``."""
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).astype(
            np.int32
        )
        flat_arrays = (self.columns.astype(np.int32), self.values.astype(np.float32))
        return [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * residuals[self.rows], self.width)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    max_steps: int = 300,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise ``objective``, which returns a loss and its gradient, using L-BFGS with backtracking line search."""
    weights, (loss, gradient) = initial_weights, objective(initial_weights)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(weights + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        improvement = loss - new_loss
        if step @ gradient_delta > 1e-12:
            history.append((step, gradient_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
