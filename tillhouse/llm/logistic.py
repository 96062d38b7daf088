"""Logistic regression on a bounded sample of examples, and the resulting model as a column expression."""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, from_json, lit

_NEWTON_STEPS = 40
_SOLVER_STEPS = 50


class Features(NamedTuple):
    """A sparse matrix with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_equal_length(
        cls, columns: np.ndarray, values: np.ndarray, width: int
    ) -> "Features":
        """From two arrays that hold the same number of columns and values for every example."""
        size, each = values.shape
        return cls(
            np.repeat(np.arange(size), each),
            columns.ravel(),
            values.ravel(),
            (size, width),
        )

    @classmethod
    def dense(cls, values: np.ndarray) -> "Features":
        return cls.of_equal_length(np.indices(values.shape)[1], values, values.shape[1])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, per_example: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * per_example[self.rows], self.shape[1]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def cross_entropy(log_odds: np.ndarray, targets: np.ndarray) -> float:
    return float((np.logaddexp(0, log_odds) - targets * log_odds).sum())


def to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def weighted_sum(
    weights: np.ndarray, entries: Sequence[tuple[Column, Column]]
) -> Column:
    """The log-odds of a row whose features are the given (column, value) pairs."""
    table = from_json(lit(json.dumps(weights.tolist())), "array<double>")
    return sum(table[column] * value for column, value in entries)


def fit_logistic(
    features: Features,
    targets: np.ndarray,
    penalty: float,
    default: np.ndarray | None = None,
) -> np.ndarray:
    """The weights of least cross-entropy against `targets`, which may be probabilities, by Newton's method.

    `penalty` weighs their squared distance from `default` (zeros), which is thus the result if there are no examples.
    """
    default = np.zeros(features.shape[1]) if default is None else default
    squares = features._replace(values=features.values**2)

    def loss(weights: np.ndarray) -> float:
        return (
            cross_entropy(features.times(weights), targets)
            + penalty / 2 * ((weights - default) ** 2).sum()
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        predicted = sigmoid(features.times(weights))
        variances = predicted * (1 - predicted)
        return solve_conjugate_gradient(
            lambda vector: features.transposed_times(variances * features.times(vector))
            + penalty * vector,
            squares.transposed_times(variances) + penalty,
            features.transposed_times(predicted - targets)
            + penalty * (weights - default),
        )

    return minimise_loss(loss, newton_step, default)


def minimise_loss(
    loss: Callable[[np.ndarray], float],
    newton_step: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
) -> np.ndarray:
    """Take steps, each halved until it does not raise the loss, while they gain anything."""
    weights, current = start, loss(start)
    for _ in range(_NEWTON_STEPS):
        step = newton_step(weights)
        while (improved := loss(weights - step)) > current:
            step /= 2
        weights = weights - step
        gain = current - improved
        current = improved
        if gain <= 1e-5 * current:
            break
    return weights


def solve_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Approximately the x with `multiply(x) = target`, by conjugate gradients scaled with the matrix's diagonal."""
    solution = np.zeros(len(target))
    residual = target
    direction = target / diagonal
    first_error = error = residual @ direction
    for _ in range(_SOLVER_STEPS):
        if error <= 1e-4 * first_error:
            break
        image = multiply(direction)
        length = error / (direction @ image)
        solution = solution + length * direction
        residual = residual - length * image
        error, earlier = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / earlier * direction
    return solution
