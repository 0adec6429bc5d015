"""Cumulative-link ordinal regression with the logistic link (McCullagh, 1980).

``P(grade > k) = sigmoid(x . w - thresholds[k])``: all grades share one weight vector, and only
their ascending thresholds differ.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from scorewright.errors import warn_not_converged

MAX_PASSES = 100
# Stop once a step's predicted decrease is at most this fraction of the objective.
CONVERGENCE_TOLERANCE = 1e-7

MAX_ITERATIONS = 5000
TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and threshold index ``k``."""
    return _sigmoid(scores[:, np.newaxis] - thresholds)


def fit_ordinal(
    matrix: SparseRows, n_features: int, levels: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimizing total log-loss plus L1 and L2 weight penalties.

    ``levels`` holds each row's zero-based grade index. Every index up to the maximum must occur.
    """
    loss_fn = partial(log_loss, matrix, levels)
    return fit_ordinal_distributed(
        loss_fn, n_features, np.bincount(levels), lasso, ridge
    )


def fit_ordinal_distributed(
    loss_fn: Callable[[np.ndarray, np.ndarray], tuple],
    n_features: int,
    level_counts: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the same model as :func:`fit_ordinal` on data that need not fit in memory.

    ``loss_fn(weights, thresholds)`` sums :func:`log_loss` over all rows. The proximal Newton method
    needs few such passes. Backtracking halves each step until it lowers the objective. This also
    keeps the thresholds ordered, because the loss is infinite when they cross.
    """
    cum_probs = np.cumsum(level_counts)[:-1] / max(np.sum(level_counts), 1)
    params = np.concatenate([np.zeros(n_features), np.log(cum_probs / (1 - cum_probs))])
    if not len(cum_probs):
        return params, cum_probs
    is_weight = np.arange(len(params)) < n_features
    l1, l2 = lasso * is_weight, ridge * is_weight

    best_params, best_objective = params, np.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = loss_fn(params[:n_features], params[n_features:])
        objective = loss + l1 @ np.abs(params) + l2 @ params**2 / 2
        if not objective <= best_objective:
            params = (params + best_params) / 2
            continue
        best_params = params
        best_objective = objective
        smooth_grad = gradient + l2 * params
        params = _minimize_quadratic(
            best_params, smooth_grad, hessian + np.diag(l2), l1
        )
        decrease = smooth_grad @ (best_params - params) + l1 @ (
            np.abs(best_params) - np.abs(params)
        )
        if decrease <= CONVERGENCE_TOLERANCE * objective:
            return params[:n_features], params[n_features:]
    warn_not_converged("an ordinal fit", f"it used all {MAX_PASSES} passes")
    return best_params[:n_features], best_params[n_features:]


def log_loss(
    matrix: SparseRows, levels: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood with its gradient and Hessian.

    Derivatives are with respect to the weights, followed by the thresholds. All three results can
    be summed across row partitions of the matrix.
    """
    n_params = len(weights) + len(thresholds)
    if np.any(np.diff(thresholds) <= 0):
        return np.inf, np.zeros(n_params), np.zeros((n_params, n_params))
    scores = np.bincount(
        matrix.rows, matrix.values * weights[matrix.columns], len(levels)
    )
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[levels] - scores
    upper = cutpoints[levels + 1] - scores
    # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
    grad_lower = 1 / gap_factor - 1 + _sigmoid(lower)

    design = np.zeros((len(levels), len(weights)))
    np.add.at(design, (matrix.rows, matrix.columns), matrix.values)
    one_hot = np.eye(len(thresholds) + 1)[levels]
    is_upper = one_hot[:, :-1]
    is_lower = one_hot[:, 1:]
    gradient = np.append(
        -(grad_upper + grad_lower) @ design,
        grad_upper @ is_upper + grad_lower @ is_lower,
    )

    hess_upper, hess_lower = (
        (_sigmoid(x) * _sigmoid(-x))[:, np.newaxis] for x in (upper, lower)
    )
    curvature = hess_upper * is_upper + hess_lower * is_lower
    gap_terms = (np.sqrt(1 - gap_factor) / gap_factor)[:, np.newaxis] * (
        is_upper - is_lower
    )
    hess_cross = -design.T @ curvature
    hess_thresholds = np.diag(curvature.sum(axis=0)) + gap_terms.T @ gap_terms
    design *= np.sqrt(hess_upper + hess_lower)
    return (
        float(loss),
        gradient,
        np.block([[design.T @ design, hess_cross], [hess_cross.T, hess_thresholds]]),
    )


def _minimize_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic, given by its derivatives at ``start``, plus ``l1 @ abs(params)``.

    Uses accelerated proximal gradient descent with per-coordinate step sizes, so identical feature
    columns get identical updates. A word and its stem often produce such columns.
    """
    scale = np.sqrt(np.maximum(np.diag(hessian), np.finfo(float).eps))
    step_sizes = 1 / (
        scale**2 * max(np.linalg.eigvalsh(hessian / np.outer(scale, scale))[-1], 1)
    )
    params = start
    lookahead = start
    n_momentum_steps = 0
    for _ in range(MAX_ITERATIONS):
        updated = lookahead - step_sizes * (gradient + hessian @ (lookahead - start))
        next_params = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * l1, 0
        )
        residual = (next_params - lookahead) / step_sizes
        if np.max(np.abs(residual) / scale) <= TOLERANCE:
            break
        n_momentum_steps = (
            0 if residual @ (next_params - params) < 0 else n_momentum_steps + 1
        )
        lookahead = next_params + n_momentum_steps / (n_momentum_steps + 3) * (
            next_params - params
        )
        params = next_params
    return next_params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
