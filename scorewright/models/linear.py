"""Linear log-odds models and their regularization penalties."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from scorewright.functions.numeric import log_loss, predicted_class, sigmoid
from scorewright.functions.vectors import dot
from scorewright.operators.balancing import UNWEIGHTED, ClassWeights
from scorewright.operators.confusion import confusion_counts
from scorewright.operators.moments import Moments

TERM_SCHEMA = "term string, coefficient double, raw_coefficient double"


class Penalty(NamedTuple):
    """Elastic net penalty: ``reg_param * (elastic_net * sum|w| + (1 - elastic_net) * sum(w^2) / 2)``.

    It applies to the coefficients of standardized features, and never to the intercept.
    """

    reg_param: float
    elastic_net: float

    @property
    def l1(self) -> float:
        """The L1 regularization strength, which multiplies ``sum|w|``."""
        return self.reg_param * self.elastic_net

    @property
    def l2(self) -> float:
        """The L2 regularization strength, which multiplies ``sum(w^2) / 2``."""
        return self.reg_param * (1.0 - self.elastic_net)

    def of(self, weights: np.ndarray) -> float:
        """Compute the penalty for the given standardized coefficients."""
        return float(
            self.l1 * np.abs(weights).sum() + self.l2 * (weights @ weights) / 2
        )


NO_PENALTY = Penalty(0.0, 0.0)


@dataclass(frozen=True)
class LinearModel:
    """Log-odds of class 1 as an affine function of the unstandardized features."""

    intercept: float
    coefficients: np.ndarray

    def __sub__(self, other: LinearModel) -> LinearModel:
        return LinearModel(
            self.intercept - other.intercept, self.coefficients - other.coefficients
        )

    @property
    def n_nonzero(self) -> int:
        """The number of nonzero coefficients."""
        return int(np.count_nonzero(self.coefficients))

    def log_odds(self) -> Column:
        """Return a column expression for each row's log-odds."""
        return dot(self.coefficients) + self.intercept

    def standardized(self, moments: Moments) -> tuple[float, np.ndarray]:
        """Return the intercept and coefficients for features standardized by ``moments``."""
        intercept = self.intercept + float(self.coefficients @ moments.mean)
        return intercept, self.coefficients * moments.std

    def terms(self, feature_names: Sequence[str], moments: Moments) -> Iterator[tuple]:
        """Yield one ``TERM_SCHEMA`` row for the intercept and one per feature."""
        intercept, weights = self.standardized(moments)
        yield "intercept", intercept, self.intercept
        yield from zip(feature_names, weights, self.coefficients, strict=True)

    def confusion(self, df: DataFrame) -> Row:
        """Compute the ``confusion_counts`` of the model's predictions on labelled rows."""
        prediction = predicted_class(sigmoid(self.log_odds())).alias("prediction")
        return confusion_counts(df.select(prediction, "label")).first()

    def mean_log_loss(
        self, df: DataFrame, class_weights: ClassWeights = UNWEIGHTED
    ) -> float:
        """Compute the model's weighted mean log-loss over labelled rows."""
        label = col("label")
        losses = df.withColumn("log_odds", self.log_odds()).select(
            class_weights.of(label).alias("weight"),
            log_loss(col("log_odds"), label).alias("loss"),
        )
        return losses.agg(expr("sum(weight * loss) / sum(weight)")).first()[0]
