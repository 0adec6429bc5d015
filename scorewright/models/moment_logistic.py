"""Ridge logistic regression from moments alone, for rows that cannot be read again.

Rows are grouped by class and by log-odds bucket on arrival. Within a group, any similar model's
log-odds are approximately normal, with a mean and variance derived from the group's moments. The
expected log-loss is then a sum of one-dimensional integrals. Unlike a gradient or Newton update of
the previous model, this does not lose information from earlier batches when rows arrive sorted by
label.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial.hermite_e import hermegauss
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from scorewright.frames import prevent_inlining
from scorewright.functions.numeric import constant_array
from scorewright.models.linear import LinearModel, Penalty
from scorewright.models.newton import ProximalNewtonOptimizer
from scorewright.operators.moments import (
    GroupedMoments,
    Moments,
    compute_grouped_covariance,
)

# Bucket boundaries, as offsets from the base rate's log-odds. Part 0 holds the rows that arrived
# before a model was available to bucket them.
BAND_EDGES = np.array([-math.inf, -1.0, 0.0, 1.5])

MAX_STEPS = 100

_NODES, _NODE_WEIGHTS = hermegauss(48)
_NODE_WEIGHTS /= _NODE_WEIGHTS.sum()


def update_moments(
    previous: GroupedMoments, df: DataFrame, reg_param: float
) -> GroupedMoments:
    """Merge the moments of a cached DataFrame into the previous moments.

    Takes two passes: one to fit a preliminary model, and one to bucket the rows by its log-odds.
    """
    unbucketed = previous.merged(compute_grouped_covariance(df))
    if not all(unbucketed.class_counts()):
        return unbucketed
    model = fit_from_moments(unbucketed, reg_param)
    edges = constant_array(BAND_EDGES + _base_log_odds(unbucketed))
    bucket = size(F.filter(edges, lambda edge: edge <= col("log_odds")))
    bucketed_df = df.withColumn(
        "log_odds", prevent_inlining(model.log_odds())
    ).withColumn("part", bucket)
    return previous.merged(compute_grouped_covariance(bucketed_df))


def fit_from_moments(grouped_moments: GroupedMoments, reg_param: float) -> LinearModel:
    """Minimize the expected log-loss plus a ridge penalty on the standardized coefficients.

    Until both classes have been seen, the model predicts a smoothed base rate.
    """
    pooled = grouped_moments.over()
    start = np.append(_base_log_odds(grouped_moments), np.zeros(len(pooled.mean)))
    if not all(grouped_moments.class_counts()):
        return LinearModel(float(start[0]), start[1:])

    groups = [
        _ClassGaussian(label, moments, pooled)
        for (_, label), moments in grouped_moments.groups.items()
    ]
    optimizer = ProximalNewtonOptimizer(
        start, np.zeros(len(start)), Penalty(reg_param, 0.0), MAX_STEPS
    )
    while not optimizer.done:
        contributions = [group.derivatives(optimizer.point) for group in groups]
        loss, gradient, hessian = map(sum, zip(*contributions))
        optimizer.advance(
            loss, gradient, hessian[np.ix_(optimizer.free, optimizer.free)]
        )
    coefficients = optimizer.point[1:] * pooled.scale + 0.0
    return LinearModel(
        float(optimizer.point[0] - coefficients @ pooled.mean), coefficients
    )


def _base_log_odds(grouped_moments: GroupedMoments) -> float:
    n_negative, n_positive = grouped_moments.class_counts()
    return math.log((n_positive + 0.5) / (n_negative + 0.5))


class _ClassGaussian:
    """Gaussian approximation of a single-class group, over ``(1, standardized features)``."""

    def __init__(self, label: int, moments: Moments, pooled: Moments):
        scale = pooled.scale
        self._label = label
        self._weights = _NODE_WEIGHTS * (moments.n_rows / pooled.n_rows)
        self._mean = np.append(1.0, (moments.mean - pooled.mean) * scale)
        self._covariance = np.pad(
            moments.scatter * np.outer(scale, scale) / moments.n_rows, (1, 0)
        )

    def derivatives(self, point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return this group's contribution to the expected loss, gradient and Hessian."""
        cross_cov = self._covariance @ point
        log_odds_std = math.sqrt(max(point @ cross_cov, 0.0))
        direction = (
            cross_cov / log_odds_std if log_odds_std else np.zeros(len(cross_cov))
        )
        # Expected features conditional on the log-odds at each quadrature node.
        features = self._mean + np.outer(_NODES, direction)
        log_odds = features @ point
        probability = (1.0 + np.tanh(log_odds / 2)) / 2
        curvature = self._weights * probability * (1.0 - probability)
        residual_cov = self._covariance - np.outer(direction, direction)
        return (
            self._weights @ np.logaddexp(0.0, (1 - 2 * self._label) * log_odds),
            (self._weights * (probability - self._label)) @ features,
            (features.T * curvature) @ features + curvature.sum() * residual_cov,
        )
