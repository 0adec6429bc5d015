"""Numeric column expressions for scores and arrays."""

from __future__ import annotations

import math

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    expr,
    forall,
    greatest,
    lit,
    log1p,
)

DECISION_THRESHOLD = 0.5


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Column | str) -> Column:
    """Return whether an array is non-null and contains no null, NaN or infinity."""
    return coalesce(forall(values, is_finite), lit(False))


def array_sum(values: Column) -> Column:
    """Sum in array order, so that equal arrays give exactly equal sums."""
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_literal(values: ArrayLike, element_type: str = "double") -> str:
    """Build SQL for a numeric array from one constant-folded string, not an expression per item."""
    values_csv = ",".join(map(repr, np.asarray(values).tolist()))
    array_sql = f"split('{values_csv}', ',')" if values_csv else "array()"
    return f"cast({array_sql} as array<{element_type}>)"


def constant_array(values: ArrayLike, element_type: str = "double") -> Column:
    """Return a constant numeric array column."""
    return expr(array_literal(values, element_type))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the natural log-loss for a 0/1 label; numerically stable for extreme log-odds."""
    negative_margin = (1.0 - 2.0 * label) * log_odds
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))


def predicted_class(probability: Column) -> Column:
    """Return 1.0 above the decision threshold, 0.0 at or below it, and null for null input."""
    return (probability > DECISION_THRESHOLD).cast("double")
