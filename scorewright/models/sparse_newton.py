"""Penalized logistic regression on sparse data of any dimension, using orthant-wise Newton steps.

Any coefficient can be updated in any iteration. The Hessian is never materialized: the conjugate
gradient method needs only Hessian-vector products, and each product takes one pass whose cost
scales with the number of stored values.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from scorewright.errors import warn_not_converged
from scorewright.models.linear import LinearModel, Penalty
from scorewright.operators.balancing import require_both_classes
from scorewright.operators.blocks import Block, aggregate_blocks
from scorewright.operators.moments import GroupedMoments

GRADIENT_TOLERANCE = 1e-8
CG_RELATIVE_TOLERANCE = 0.01
MAX_CG_ITERATIONS = 50
MAX_CORRECTIONS = 5
MAX_BACKTRACKS = 30

_DAMPING = 1e-9
_ROUNDING_TOLERANCE = 1e-14


def fit_sparse(
    rows: DataFrame, grouped_moments: GroupedMoments, penalty: Penalty, max_iter: int
) -> LinearModel:
    """Minimize the penalized mean log-loss on a cached DataFrame, warning on non-convergence."""
    n_negative, n_positive = grouped_moments.class_counts()
    require_both_classes(n_negative, n_positive)
    problem = _LogisticObjective(rows, grouped_moments, penalty)
    point = np.append(math.log(n_positive / n_negative), np.zeros(len(problem.l1) - 1))
    objective, gradient = problem.measure(point)
    for _ in range(max_iter):
        if np.abs(problem.steepest(point, gradient)).max() <= GRADIENT_TOLERANCE:
            break
        for trial in problem.trial_points(point, gradient):
            evaluation = problem.measure(trial)
            if evaluation[0] <= objective + _ROUNDING_TOLERANCE:
                point, (objective, gradient) = trial, evaluation
                break
        else:
            break
    if (
        gradient_norm := np.abs(problem.steepest(point, gradient)).max()
    ) > GRADIENT_TOLERANCE:
        warn_not_converged(
            "a sparse logistic fit", f"its steepest slope is still {gradient_norm:.1e}"
        )
    return problem.model(point)


def fit_softmax(
    rows: DataFrame, grouped_moments: GroupedMoments, penalty: Penalty, max_iter: int
) -> tuple[LinearModel, LinearModel]:
    """Fit a two-class softmax regression and return one penalized linear model per class.

    The loss depends only on the difference between the two scores, and the penalty is minimized
    when they are equal and opposite. The problem reduces to one binary fit with half the L2 term.
    """
    reg_param = penalty.l1 + penalty.l2 / 2
    binary_penalty = Penalty(reg_param, penalty.l1 / reg_param if reg_param else 0.0)
    binary_model = fit_sparse(rows, grouped_moments, binary_penalty, max_iter)
    intercept = binary_model.intercept / 2
    coefficients = binary_model.coefficients / 2
    return LinearModel(-intercept, 0.0 - coefficients), LinearModel(
        intercept, coefficients
    )


class _LogisticObjective:
    """Penalized log-loss as a function of the intercept and the standardized coefficients."""

    def __init__(
        self, rows: DataFrame, grouped_moments: GroupedMoments, penalty: Penalty
    ):
        self.rows = rows
        self.moments = grouped_moments.over()
        self.penalty = penalty
        is_penalized = np.arange(len(self.moments.mean) + 1) > 0
        self.l1 = penalty.l1 * is_penalized
        self.l2 = penalty.l2 * is_penalized

    def model(self, point: np.ndarray) -> LinearModel:
        coefficients = point[1:] * self.moments.scale + 0.0
        return LinearModel(
            float(point[0] - coefficients @ self.moments.mean), coefficients
        )

    def measure(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective and the gradient of its smooth part (excluding the L1 term)."""
        model = self.model(point)

        def compute_residuals_and_loss(block: Block) -> tuple[np.ndarray, float]:
            log_odds = block.times(model.coefficients) + model.intercept
            loss = np.logaddexp(0.0, (1.0 - 2.0 * block.labels) * log_odds).sum()
            return (1.0 + np.tanh(log_odds / 2)) / 2 - block.labels, loss

        gradient, loss = self._mean_over_rows(compute_residuals_and_loss)
        return loss + self.penalty.of(point[1:]), gradient + self.l2 * point

    def steepest(self, point: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Return the L1 pseudo-gradient, which is 0 for a zero coefficient if |gradient| <= l1."""
        at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - self.l1, 0.0)
        return np.where(point == 0, at_zero, gradient + self.l1 * np.sign(point))

    def trial_points(
        self, point: np.ndarray, gradient: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield line search candidates.

        The first is the Newton point, corrected by clamping coefficients that change sign to 0.
        The rest backtrack by repeatedly halving the uncorrected step.
        """
        pseudo_gradient = self.steepest(point, gradient)
        signs = np.where(point == 0, -np.sign(pseudo_gradient), np.sign(point)) * (
            self.l1 > 0
        )
        is_active = (signs != 0) | (self.l1 == 0)

        def matvec(vector: np.ndarray) -> np.ndarray:
            return self._curvature_times(point, vector)

        step = uncorrected_step = _conjugate_gradients(
            matvec, -pseudo_gradient, is_active
        )
        for _ in range(MAX_CORRECTIONS):
            crosses_zero = (point + step) * signs < 0
            if not crosses_zero.any():
                break
            is_active = is_active & ~crosses_zero
            clamp_step = np.where(is_active, 0.0, -point)
            step = clamp_step + _conjugate_gradients(
                matvec, -pseudo_gradient - matvec(clamp_step), is_active
            )
        for n_backtracks in range(MAX_BACKTRACKS):
            trial = point + (
                uncorrected_step / 2**n_backtracks if n_backtracks else step
            )
            yield np.where(trial * signs < 0, 0.0, trial)

    def _curvature_times(self, point: np.ndarray, vector: np.ndarray) -> np.ndarray:
        model = self.model(point)
        direction = self.model(vector)

        def compute_curvature_weights(block: Block) -> tuple[np.ndarray, float]:
            log_odds = block.times(model.coefficients) + model.intercept
            variance = (1.0 - np.tanh(log_odds / 2) ** 2) / 4
            return (
                variance * (block.times(direction.coefficients) + direction.intercept),
                0.0,
            )

        if not vector.any():
            return vector
        return (
            self._mean_over_rows(compute_curvature_weights)[0]
            + (self.l2 + _DAMPING) * vector
        )

    def _mean_over_rows(
        self, weight_fn: Callable[[Block], tuple[np.ndarray, float]]
    ) -> tuple[np.ndarray, float]:
        """Average ``weight * (1, standardized features)`` and a scalar total over all rows.

        ``weight_fn`` returns the row weights and the scalar total for one block.
        """

        def summarize(block: Block) -> dict:
            weights, total = weight_fn(block)
            return {
                "sums": np.append(
                    block.transposed_times(weights), [weights.sum(), total]
                )
            }

        sums = aggregate_blocks(self.rows, summarize, self.l1.nbytes)["sums"]
        feature_means, (mean_weight, total) = np.split(
            sums / self.moments.n_rows, [len(sums) - 2]
        )
        centred = feature_means - mean_weight * self.moments.mean
        return np.append(mean_weight, centred * self.moments.scale), total


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, is_active: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` over the active set, accurately enough for one Newton step."""
    solution = np.zeros(len(rhs))
    residual = rhs * is_active
    direction = residual
    residual_sq = residual @ residual
    threshold = CG_RELATIVE_TOLERANCE**2 * residual_sq
    for _ in range(MAX_CG_ITERATIONS):
        if residual_sq <= threshold:
            break
        product = matvec(direction) * is_active
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = residual @ residual
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
