"""Sparse logistic regression with a penalty on the score differences of paired inputs."""

from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SWEEPS, _TOLERANCE = 200, 1e-3
_L2_PENALTY = 0.05
# One featureless pseudo-example keeps the bias finite, and low when there is no other data.
_PRIOR_RATE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    SCHEMA: ClassVar[str] = "features array<int>, amounts array<double>"

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def summed(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> "SparseRows":
        """Build a matrix from unordered entries, summing those with duplicate coordinates."""
        flat_indices, inverse = np.unique(
            rows * shape[1] + columns, return_inverse=True
        )
        sums = np.bincount(inverse, values)
        return cls(
            *np.divmod(flat_indices[sums != 0], shape[1]), sums[sums != 0], shape
        )

    @classmethod
    def from_columns(cls, table: pa.Table, num_columns: int) -> "SparseRows":
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table["features"]).to_numpy()
        )
        columns, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "amounts")
        )
        return cls(rows, columns, values, (len(table), num_columns))

    def to_columns(self) -> dict[str, pa.Array]:
        bounds = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        flat_columns = {"features": self.columns, "amounts": self.values}
        return {
            name: pa.LargeListArray.from_arrays(bounds, values)
            for name, values in flat_columns.items()
        }

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return replace(self, values=values)

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the dense vector ``values`` appended as a new column."""
        (num_rows, num_columns), rows = self.shape, np.flatnonzero(values)
        entries = zip(
            (self.rows, self.columns, self.values),
            (rows, np.full(len(rows), num_columns), values[rows]),
        )
        return self.summed(*map(np.concatenate, entries), (num_rows, num_columns + 1))

    def minus(self, other: "SparseRows") -> "SparseRows":
        entries = zip(
            (self.rows, self.columns, self.values),
            (other.rows, other.columns, -other.values),
        )
        return self.summed(*map(np.concatenate, entries), self.shape)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        indices_by_column = np.split(
            order, np.searchsorted(self.columns[order], np.arange(self.shape[1]))
        )[1:]
        return [
            (self.rows[indices], self.values[indices]) for indices in indices_by_column
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_paired_logistic(
    examples: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    pair_diffs: SparseRows,
    pair_penalties: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent with bounded Newton steps.

    The objective is the log loss weighted by ``counts``, plus each pair's squared score difference
    weighted by ``pair_penalties``, plus L1 regularization (``l1_penalty``) and a fixed L2 penalty.
    """
    weights, bias = np.zeros(examples.shape[1]), 0.0
    scores = np.zeros(examples.shape[0])
    score_diffs = np.zeros(pair_diffs.shape[0])
    coordinates = list(zip(examples.by_column(), pair_diffs.by_column()))
    for _ in range(_MAX_SWEEPS):
        probs = sigmoid(scores + bias)
        prior = sigmoid(bias)
        gradient = counts @ (probs - labels) + prior - _PRIOR_RATE
        max_step = abs(
            step := _newton_step(
                gradient, counts @ (probs * (1 - probs)) + prior * (1 - prior)
            )
        )
        bias += step
        for feature, ((rows, values), (pairs, diffs)) in enumerate(coordinates):
            probs = sigmoid(scores[rows] + bias)
            loss_coefs = counts[rows] * values
            pair_coefs = 2 * pair_penalties[pairs] * diffs
            gradient = (
                loss_coefs @ (probs - labels[rows])
                + pair_coefs @ score_diffs[pairs]
                + l1_penalty
                + _L2_PENALTY * weights[feature]
            )
            hessian = (
                loss_coefs @ (values * probs * (1 - probs))
                + pair_coefs @ diffs
                + _L2_PENALTY
            )
            if step := max(_newton_step(gradient, hessian), -weights[feature]):
                weights[feature] += step
                scores[rows] += step * values
                score_diffs[pairs] += step * diffs
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights, float(bias)


def _newton_step(gradient: float, hessian: float) -> float:
    return -gradient / max(hessian, abs(gradient), 1e-12)
