"""Gradient descent and L-BFGS optimizers, and model selection helpers."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

INITIAL_INTERCEPT = 1.0
LBFGS_HISTORY_SIZE = 20
MAX_PASSES = 1000

# Column indices of the L-BFGS state matrix. Columns from BASIS onward are scaled: the current gradient, followed by
# a (step, gradient difference) pair for each past iteration.
WEIGHT, SCALE, ROOT_OF_VALUE, GRADIENT, BASIS = range(5)
LBFGS_STATE_COLUMNS = BASIS + 1 + 2 * LBFGS_HISTORY_SIZE


@dataclass(frozen=True)
class GradientDescent:
    """Full-batch gradient descent on unscaled features, without early stopping.

    Weights are initialized to 0 and the intercept (the weight of a constant feature 1) to 1. Iteration ``t`` subtracts
    ``step / sqrt(t) * (l2 * w + mean gradient)`` from every weight ``w``, including the intercept.
    """

    step: float = 1.0
    l2: float = 0.0
    iterations: int = 500

    def advance(self, weights, gradient, iteration: int):
        """Return the updated weights for the 1-based ``iteration``. Accepts NumPy arrays and Spark columns."""
        return weights - (weights * self.l2 + gradient) * (
            self.step / math.sqrt(iteration)
        )


class Search(Protocol):
    """Optimizer state as a possibly distributed matrix with one row per weight. Callbacks receive a block of rows."""

    def after_pass(
        self,
        weights_fn: Callable[[np.ndarray], np.ndarray],
        update_fn: Callable[..., np.ndarray],
    ) -> "Search":
        """Run one data pass with the weights from ``weights_fn``, and return the state ``update_fn(rows, means)``."""

    def total(self, map_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``map_fn`` to each partition of the matrix and sum the results."""


def minimize_lbfgs(scales: Search, l2: float, tolerance: float) -> Search:
    """Minimize a mean loss plus ``l2 / 2`` times the squared weight norm with L-BFGS, starting from zero.

    The first column of the result holds the fitted weights. ``scales`` is a single-column diagonal preconditioner: the
    estimated inverse square root of the curvature along each weight. Each pass must return every weight's gradient and
    a share of the loss. Only dot products are collected, never vectors (vector-free L-BFGS, Chen et al., 2014).

    The objective is ``l2``-strongly convex, so the optimality gap is at most ``|gradient|^2 / (2 * l2)``. Optimization
    stops when this bound is at most ``tolerance`` times the objective value.
    """
    if l2 <= 0:
        raise ValueError("Convergence can only be proven under a positive penalty.")

    def build_state(
        weights: np.ndarray, scale: np.ndarray, means: np.ndarray
    ) -> np.ndarray:
        gradient = means[:, 0] + l2 * weights
        objective = means[:, 1] + l2 / 2 * weights**2
        return np.column_stack(
            [weights, scale, np.sqrt(objective), gradient, gradient * scale]
        )

    def take_step(state: Search, coefficients: np.ndarray) -> Search:
        def compute_weights(rows: np.ndarray) -> np.ndarray:
            return rows[:, [WEIGHT]] + rows[:, [SCALE]] * (
                rows[:, BASIS:] @ coefficients[:, None]
            )

        def update_state(rows: np.ndarray, means: np.ndarray) -> np.ndarray:
            new_rows = build_state(compute_weights(rows)[:, 0], rows[:, SCALE], means)
            history = rows[:, BASIS + 1 :][:, 2 - 2 * LBFGS_HISTORY_SIZE :]
            return np.column_stack(
                [
                    new_rows,
                    history,
                    rows[:, BASIS:] @ coefficients,
                    new_rows[:, BASIS] - rows[:, BASIS],
                ]
            )

        return state.after_pass(compute_weights, update_state)

    def with_gram_matrix(state: Search) -> tuple[Search, np.ndarray]:
        return state, state.total(lambda rows: rows.T @ rows)

    initial_state = scales.after_pass(
        np.zeros_like,
        lambda rows, means: build_state(np.zeros(len(rows)), rows[:, 0], means),
    )
    (best_state, gram), step_size = with_gram_matrix(initial_state), 1.0
    for _ in range(MAX_PASSES):
        objective = gram[ROOT_OF_VALUE, ROOT_OF_VALUE]
        if gram[GRADIENT, GRADIENT] / (2 * l2) <= tolerance * objective:
            return best_state
        coefficients = -step_size * _two_loop_recursion(gram[BASIS:, BASIS:])
        trial_state, trial_gram = with_gram_matrix(take_step(best_state, coefficients))
        if (
            trial_gram[ROOT_OF_VALUE, ROOT_OF_VALUE]
            <= objective + 1e-4 * gram[BASIS, BASIS:] @ coefficients
        ):
            best_state = trial_state
            gram = trial_gram
            step_size = 1.0
        else:
            step_size /= 4
    raise ArithmeticError(f"No convergence in {MAX_PASSES} passes.")


def _two_loop_recursion(gram: np.ndarray) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient (Nocedal, 1980).

    The result is a vector of coefficients for the basis vectors whose Gram matrix is ``gram``.
    """
    coefficients = np.eye(len(gram))[0]
    step_indices = range(1, len(gram), 2)
    alphas = {}
    for i in reversed(step_indices):
        alphas[i] = gram[i] @ coefficients / gram[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    if step_indices:
        coefficients *= gram[-2, -1] / gram[-1, -1]
    for i in step_indices:
        coefficients[i] += alphas[i] - gram[i + 1] @ coefficients / gram[i, i + 1]
    return coefficients


def finite_or_none(value: float | None) -> float | None:
    return float(value) if value is not None and math.isfinite(value) else None


def argmin_or_none(scores: Sequence[float | None]) -> int | None:
    """Return the index of the lowest non-missing score, or ``None`` if there is none. Ties go to the first index."""
    valid_indices = [index for index, score in enumerate(scores) if score is not None]
    return min(valid_indices, key=scores.__getitem__, default=None)
