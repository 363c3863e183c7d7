"""Newton-CG solver for per-series logistic regression, aggregating over blocks of rows.

This module is pickled by value and sent to the executors, so it depends only on numpy.
"""

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np

GRADIENT_TOLERANCE = 1e-10


class Block:
    """A batch of sparse rows, each with coefficient indices, feature values, a label and a weight."""

    def __init__(self, rows: Iterable[tuple]) -> None:
        indices, values, labels, weights = zip(*rows)
        self.places = np.concatenate(indices)
        self._values = np.concatenate(values)
        self._rows = np.repeat(np.arange(len(indices)), list(map(len, indices)))
        self._labels = np.array(labels)
        self.weights = np.array(weights)

    def loss(self, coefficients: np.ndarray) -> float:
        return self.weights @ np.logaddexp(
            0, (1 - 2 * self._labels) * self._margins(coefficients)
        )

    def gradient(self, coefficients: np.ndarray) -> np.ndarray:
        return self._by_place(
            self._chances(coefficients) - self._labels, len(coefficients)
        )

    def curvature(self, coefficients: np.ndarray, direction: np.ndarray) -> np.ndarray:
        proba = self._chances(coefficients)
        return self._by_place(
            proba * (1 - proba) * self._margins(direction), len(coefficients)
        )

    def _margins(self, coefficients: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, self._values * coefficients[self.places])

    def _chances(self, coefficients: np.ndarray) -> np.ndarray:
        return (1 + np.tanh(self._margins(coefficients) / 2)) / 2

    def _by_place(self, row_factors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.places, self._values * (self.weights * row_factors)[self._rows], width
        )


def minimise(
    sum_blocks: Callable[[Callable[[Block], Any]], Any],
    l2_mask: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Return the coefficients ``w`` minimising weighted log loss plus ``sum(w[l2_mask] ** 2) / 2``.

    ``sum_blocks`` applies a function to every block, local or distributed, and sums the results.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        return (
            sum_blocks(lambda block: block.loss(candidate))
            + np.square(candidate[l2_mask]).sum() / 2
        )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        return (
            sum_blocks(lambda block: block.curvature(coefficients, direction))
            + l2_mask * direction
        )

    coefficients = np.zeros(len(l2_mask))
    tolerance = GRADIENT_TOLERANCE * sum_blocks(lambda block: block.weights.sum())
    for _ in range(max_steps):
        gradient = (
            sum_blocks(lambda block: block.gradient(coefficients))
            + l2_mask * coefficients
        )
        if np.abs(gradient).max() <= tolerance:
            break
        step = _conjugate_gradient(apply_hessian, -gradient)
        max_loss = compute_loss(coefficients) * (1 + 1e-12)
        while compute_loss(coefficients + step) > max_loss:
            step /= 2
        coefficients += step
    return coefficients


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` to a relative residual of 1%, which suffices for a Newton step."""
    solution = np.zeros_like(target)
    residual = target.copy()
    direction = target.copy()
    sq_norm = initial_sq_norm = residual @ residual
    while sq_norm > 1e-4 * initial_sq_norm:
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        sq_norm, previous_sq_norm = residual @ residual, sq_norm
        direction = residual + sq_norm / previous_sq_norm * direction
    return solution
