"""Sparse logistic regression, fitted on a bounded sample and applied inside tasks."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from registerkit.llm import arrays

# Features are hashed into this many columns.
FEATURE_BITS = 22


@dataclass
class SparseRows:
    """A matrix of ``size`` rows as the row, column and value of its entries."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    size: int

    @classmethod
    def counting(cls, row: np.ndarray, hashes: np.ndarray, size: int) -> SparseRows:
        """How often each row has each hashed feature."""
        cells = np.sort(
            row << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        )
        firsts, counts = arrays.run_bounds(arrays.changes(cells))
        row, column = np.divmod(cells[firsts], 1 << FEATURE_BITS)
        return cls(
            row.astype(np.int32),
            column.astype(np.int32),
            counts.astype(np.float32),
            size,
        )

    def rows(self, chosen: np.ndarray) -> SparseRows:
        """The rows of a mask, numbered anew."""
        kept = chosen[self.row]
        numbers = np.cumsum(chosen, dtype=np.int32) - 1
        row = numbers[self.row[kept]]
        return SparseRows(row, self.column[kept], self.value[kept], chosen.sum())

    def columns(self, chosen: np.ndarray) -> SparseRows:
        """Some hashed columns, given in ascending order and numbered anew."""
        wanted = np.zeros(1 << FEATURE_BITS, bool)
        wanted[chosen] = True
        kept = np.flatnonzero(wanted[self.column])
        column = np.searchsorted(chosen, self.column[kept])
        return SparseRows(self.row[kept], column, self.value[kept], self.size)

    def beside(self, dense: np.ndarray, first_column: int) -> SparseRows:
        """With the columns of a dense matrix added, from ``first_column`` on."""
        row, column = np.indices(dense.shape).reshape(2, -1)
        added = row, first_column + column, dense.ravel()
        entries = zip((self.row, self.column, self.value), added)
        return SparseRows(*map(np.concatenate, entries), self.size)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """A score per row and class. ``weights`` has a row per class, which ends in its bias."""
        sums = [
            np.bincount(self.row, self.value * own[self.column], self.size)
            for own in weights
        ]
        return np.stack(sums, axis=1) + weights[:, -1]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Each row of scores as probabilities."""
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The summed surprise at the true classes."""
    return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-300).sum()


def fit_logistic(
    rows: SparseRows, labels: np.ndarray, classes: int, columns: int, penalty: float
) -> np.ndarray:
    """The weights, for :meth:`SparseRows.scores`, of least log loss plus squared-weight penalty."""
    shape = classes, columns + 1
    # The bias is held back just enough to stay finite for a class without examples.
    penalties = np.append(np.full(columns, penalty), 1e-3)

    def loss_and_gradient(flat: np.ndarray) -> tuple[float, np.ndarray]:
        weights = flat.reshape(shape)
        errors = softmax(rows.scores(weights))
        loss = log_loss(errors, labels) + (penalties * weights**2).sum() / 2
        errors[np.arange(rows.size), labels] -= 1
        gradient = penalties * weights
        for own, error in zip(gradient, errors.T):
            own += np.bincount(rows.column, rows.value * error[rows.row], columns + 1)
            own[-1] += error.sum()
        return loss, gradient.ravel()

    return _minimise_lbfgs(loss_and_gradient, np.zeros(shape).ravel()).reshape(shape)


def _minimise_lbfgs(
    function: Callable, point: np.ndarray, most_steps: int = 200
) -> np.ndarray:
    """Limited-memory BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = function(point)
    for _ in range(most_steps):
        move = -_inverse_hessian_times(gradient, history)
        while (trial := function(point + move))[0] > value + 1e-4 * _dot(
            gradient, move
        ) + 1e-9:
            move /= 2
        if _dot(move, change := trial[1] - gradient) > 0:
            history.append((move, change))
        gain, point, (value, gradient) = value - trial[0], point + move, trial
        if gain <= 1e-5 * value:
            break
    return point


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(_dot(vector, vector) ** 0.5, 1)
    factors = []
    for move, change in reversed(history):
        factors.append(_dot(move, vector) / _dot(move, change))
        vector = vector - factors[-1] * change
    move, change = history[-1]
    vector = vector * _dot(move, change) / _dot(change, change)
    for (move, change), factor in zip(history, reversed(factors)):
        vector = vector + (factor - _dot(change, vector) / _dot(move, change)) * move
    return vector


def _dot(first: np.ndarray, second: np.ndarray) -> float:
    """Without BLAS, whose threads mostly wait for each other on a busy machine."""
    return np.einsum("i,i", first, second)
