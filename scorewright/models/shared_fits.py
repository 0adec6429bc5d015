"""Fit several logistic regressions using shared passes over one table.

Tuning and comparison jobs fit many models that differ in their rows, penalty, class weights or
basis. Fitted one by one with L-BFGS, each needs up to a hundred passes, and a basis of principal
components needs a dense copy of the table. Here one pass aggregates the loss, gradient and Hessian
of every unfinished model, and Newton's method converges in about six passes. A basis is applied to
those aggregates rather than to the rows, which stay sparse.

The Hessians are dense, so this suits up to a few thousand features. Larger fits are rejected; use
:mod:`scorewright.models.sparse_newton` for those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorewright.functions.vectors import get_num_features
from scorewright.models.linear import LinearModel, Penalty
from scorewright.models.newton import ProximalNewtonOptimizer
from scorewright.operators.balancing import (
    UNWEIGHTED,
    ClassWeights,
    require_both_classes,
    require_non_negative,
)
from scorewright.operators.blocks import Block, aggregate_blocks
from scorewright.operators.moments import (
    MAX_COVARIANCE_WIDTH,
    GroupedMoments,
    Moments,
    safe_reciprocal,
    require_width_within_limit,
)
from scorewright.operators.splitting import TRAIN


@dataclass(frozen=True)
class FitSpec:
    """Configuration for one fit. Inputs are standardized, unweighted, over the rows in ``parts``.

    The inputs are the features or, given a ``basis``, their projections onto its columns.
    """

    penalty: Penalty
    parts: tuple[int, ...] = (TRAIN,)
    class_weights: ClassWeights = UNWEIGHTED
    basis: np.ndarray | None = None
    max_iter: int = 100


def fit_together(
    rows: DataFrame, census: GroupedMoments, fits: Sequence[FitSpec]
) -> list[LinearModel]:
    """Fit all models on a cached DataFrame.

    If any fit has a basis, ``census`` must come from ``compute_grouped_covariance``.
    """
    if "part" in rows.columns:
        rows = rows.where(
            col("part").isin([part for spec in fits for part in spec.parts])
        )
    states = [_FitState(spec, census) for spec in fits]
    while eval_specs := {
        i: state.probe() for i, state in enumerate(states) if not state.done
    }:
        for i, sums in _evaluate_models(rows, eval_specs).items():
            states[i].advance(*sums)
    return [state.model() for state in states]


class _EvaluationSpec(NamedTuple):
    """The inputs a task needs to evaluate one model's loss and derivatives."""

    intercept: float
    coefficients: np.ndarray
    parts: tuple[int, ...]
    row_weights: np.ndarray
    columns: np.ndarray
    centres: np.ndarray


def _evaluate_models(
    rows: DataFrame, eval_specs: dict[int, _EvaluationSpec]
) -> dict[int, tuple]:
    n_values = sum(
        get_num_features(rows) + len(spec.columns) ** 2 for spec in eval_specs.values()
    )
    return aggregate_blocks(
        rows,
        lambda block: {
            i: _evaluate_block(block, spec) for i, spec in eval_specs.items()
        },
        n_bytes=8 * n_values,
        combine=lambda left, right: tuple(a + b for a, b in zip(left, right)),
    )


def _evaluate_block(block: Block, spec: _EvaluationSpec) -> tuple:
    """Return the loss, intercept gradient, feature gradient and Hessian for one block.

    The Hessian covers the intercept and the centred ``spec.columns``.
    """
    block = block.where(np.isin(block.parts, spec.parts))
    labels = block.labels
    weights = spec.row_weights[labels.astype(int)]
    log_odds = block.times(spec.coefficients) + spec.intercept
    probability = (1.0 + np.tanh(log_odds / 2)) / 2
    residuals = weights * (probability - labels)
    loss = weights @ np.logaddexp(0.0, (1.0 - 2.0 * labels) * log_odds)

    sqrt_curvature = np.sqrt(weights * probability * (1.0 - probability))
    design = block.dense(spec.columns)
    design -= spec.centres
    design *= sqrt_curvature[:, None]
    cross_terms = sqrt_curvature @ design
    hessian = np.block(
        [
            [sqrt_curvature @ sqrt_curvature, cross_terms],
            [cross_terms[:, None], design.T @ design],
        ]
    )
    return loss, residuals.sum(), block.transposed_times(residuals), hessian


class _FitState:
    """State of one fit, optimized on standardized inputs and evaluated on unscaled features."""

    def __init__(self, spec: FitSpec, census: GroupedMoments):
        negatives, positives = census.by_class(spec.parts)
        require_both_classes(negatives.n_rows, positives.n_rows)
        weights = np.array(require_non_negative(spec.class_weights))
        weighted_counts = weights * (negatives.n_rows, positives.n_rows)
        require_both_classes(*weighted_counts)

        self._fit = spec
        self._row_weights = weights / weighted_counts.sum()
        self._moments = census.over(spec.parts)
        self._scale = _input_scale(self._moments, spec.basis)

        # Start from the optimal intercept-only model; it and its gradient have closed forms.
        base_rate = weighted_counts[1] / weighted_counts.sum()
        gradient = self._to_inputs(
            base_rate * (1.0 - base_rate) * (negatives.mean - positives.mean)
        )
        start = np.append(
            math.log(weighted_counts[1] / weighted_counts[0]), np.zeros(len(gradient))
        )
        self._newton = ProximalNewtonOptimizer(
            start, np.append(0.0, gradient), spec.penalty, spec.max_iter
        )

    @property
    def done(self) -> bool:
        return self._newton.done

    def model(self) -> LinearModel:
        weights = self._newton.point[1:] * self._scale
        coefficients = weights if self._fit.basis is None else self._fit.basis @ weights
        intercept = self._newton.point[0] - coefficients @ self._moments.mean
        # Adding 0.0 turns the -0.0 of an unused feature into 0.0.
        return LinearModel(float(intercept), coefficients + 0.0)

    def probe(self) -> _EvaluationSpec:
        mean = self._moments.mean
        columns = (
            self._newton.free[1:] - 1
            if self._fit.basis is None
            else np.arange(len(mean))
        )
        require_width_within_limit(len(columns), MAX_COVARIANCE_WIDTH)
        model, parts = self.model(), self._fit.parts
        return _EvaluationSpec(
            model.intercept,
            model.coefficients,
            parts,
            self._row_weights,
            columns,
            mean[columns],
        )

    def advance(
        self,
        loss: float,
        intercept_grad: float,
        feature_grad: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        active_inputs = self._newton.free[1:] - 1
        if self._fit.basis is not None:
            projection = np.zeros((len(hessian), len(active_inputs) + 1))
            projection[0, 0], projection[1:, 1:] = (
                1.0,
                self._fit.basis[:, active_inputs],
            )
            hessian = projection.T @ hessian @ projection
        scale = np.append(1.0, self._scale[active_inputs])
        gradient = np.append(
            intercept_grad,
            self._to_inputs(feature_grad - intercept_grad * self._moments.mean),
        )
        self._newton.advance(loss, gradient, hessian * np.outer(scale, scale))

    def _to_inputs(self, gradient: np.ndarray) -> np.ndarray:
        return (
            gradient if self._fit.basis is None else gradient @ self._fit.basis
        ) * self._scale


def _input_scale(moments: Moments, basis: np.ndarray | None) -> np.ndarray:
    """Return each input's inverse standard deviation, or 0 if it is constant up to rounding."""
    if basis is None:
        return moments.scale
    variances = moments.variances_along(basis)
    tolerance = 16 * np.finfo(float).eps * (moments.std @ np.abs(basis)) ** 2
    return safe_reciprocal(np.sqrt(np.where(variances > tolerance, variances, 0.0)))
