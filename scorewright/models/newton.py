"""Driver-side parameter updates between the data passes of a Newton fit."""

from __future__ import annotations

import math

import numpy as np

from scorewright.errors import warn_not_converged
from scorewright.models.linear import Penalty

# Stop at the first step whose predicted decrease is below this tolerance. Without a penalty, the
# minimum can lie at infinity when a feature separates the classes, so the tolerance is looser.
CONVERGENCE_TOLERANCE = 1e-9
UNPENALIZED_CONVERGENCE_TOLERANCE = 1e-6

MAX_BACKTRACKS = 30
MAX_SWEEPS = 500

# Keeps the Hessian invertible when features are duplicated or perfectly separate the classes.
DAMPING = 1e-9

# With a rare class, the initial Hessian underestimates curvature, so a full step would overshoot.
FIRST_STEP_DAMPING = 2.5

# A zero coefficient joins the active set when its gradient reaches this fraction of the L1 penalty.
ACTIVE_SET_THRESHOLD = 0.8


class ProximalNewtonOptimizer:
    """Minimize a smooth convex loss plus a penalty with the proximal Newton method.

    ``point[0]`` is the unpenalized intercept. Until ``done``, the caller evaluates the loss and
    gradient at ``point``, and the Hessian over the active set ``free``, and passes them to
    :meth:`advance`. Under an L1 penalty few parameters are active, which keeps the Hessian small.
    """

    def __init__(
        self, start: np.ndarray, gradient: np.ndarray, penalty: Penalty, max_steps: int
    ):
        is_penalized = np.arange(len(start)) > 0
        self._l1 = penalty.l1 * is_penalized
        self._l2 = penalty.l2 * is_penalized
        self._penalty = penalty
        self._least_gain = (
            CONVERGENCE_TOLERANCE
            if penalty.reg_param
            else UNPENALIZED_CONVERGENCE_TOLERANCE
        )
        self._steps_left = max_steps
        self._halvings_left = MAX_BACKTRACKS
        self._best, self._best_objective = start, math.inf
        self.point = start
        self.free = self._free_terms(gradient)
        self.done = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take the next step, or backtrack by halving the last one if the objective got worse."""
        objective = loss + self._penalty.of(self.point[1:])
        if not objective <= self._best_objective:
            self._halvings_left -= 1
            self.done = self._halvings_left < 0
            self.point = self._best if self.done else (self.point + self._best) / 2
            if self.done:
                warn_not_converged(
                    "a logistic fit", "no shorter step lowers its objective"
                )
            return
        if self._best_objective == math.inf:
            hessian = FIRST_STEP_DAMPING * hessian
        self._best, self._best_objective = self.point, objective
        if self._steps_left == 0:
            self.done = True
            warn_not_converged("a logistic fit", "it used all of its iterations")
            return

        active = self.free
        reg_gradient = gradient + self._l2 * self.point
        reg_hessian = hessian + np.diag(self._l2[active] + DAMPING)
        current = self.point[active]
        updated = _minimize_quadratic(
            current, reg_gradient[active], reg_hessian, self._l1[active]
        )
        decrease = reg_gradient[active] @ (current - updated) + self._l1[active] @ (
            np.abs(current) - np.abs(updated)
        )
        inactive_violations = np.delete(self._steepness(reg_gradient), active)

        self.point = self.point.copy()
        self.point[active] = updated
        self.free = self._free_terms(reg_gradient)
        self._steps_left -= 1
        self.done = (
            decrease + inactive_violations @ inactive_violations < self._least_gain
        )

    def _steepness(self, gradient: np.ndarray) -> np.ndarray:
        """Return each parameter's optimality (KKT) violation; all are zero at the minimum."""
        at_zero = np.maximum(np.abs(gradient) - self._l1, 0.0)
        return np.where(
            self._best == 0, at_zero, np.abs(gradient + self._l1 * np.sign(self._best))
        )

    def _free_terms(self, gradient: np.ndarray) -> np.ndarray:
        """Return the active set: the indices of the parameters the next step may update."""
        return np.flatnonzero(
            (self.point != 0) | (np.abs(gradient) >= ACTIVE_SET_THRESHOLD * self._l1)
        )


def _minimize_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic, given by its derivatives at ``start``, plus ``l1 @ abs(point)``.

    Reaching the coordinate descent sweep limit only shortens this step; the outer optimizer
    continues as long as the objective can improve.
    """
    if not l1.any():
        return start - np.linalg.solve(hessian, gradient)
    point = start.copy()
    gradient = gradient.copy()
    total_decrease = 0.0
    for _ in range(MAX_SWEEPS):
        decrease = 0.0
        for i, row in enumerate(hessian):
            unthresholded = point[i] * row[i] - gradient[i]
            value = (
                math.copysign(max(abs(unthresholded) - l1[i], 0.0), unthresholded)
                / row[i]
            )
            if delta := value - point[i]:
                point[i] = value
                gradient += delta * row
                decrease += row[i] * delta * delta
        total_decrease += decrease
        if decrease <= 1e-8 * total_decrease:
            break
    return point
