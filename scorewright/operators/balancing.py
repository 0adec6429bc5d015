"""Class counts and loss weights for handling class imbalance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from scorewright.errors import UnusableDataError

# Added to the positive rate so that the majority class keeps slightly over half the total weight.
BALANCING_MARGIN = 0.03


class ClassWeights(NamedTuple):
    """Per-class loss weights, indexed by label."""

    negative: float
    positive: float

    def of(self, label: Column) -> Column:
        """Return a column with each row's class weight."""
        return when(label == 0, self.negative).when(label == 1, self.positive)


UNWEIGHTED = ClassWeights(1.0, 1.0)


def balancing_weights(
    n_negative: int, n_positive: int, margin: float = BALANCING_MARGIN
) -> ClassWeights:
    """Weight negatives by the positive rate plus ``margin``, and positives by the complement."""
    if n_negative + n_positive == 0:
        raise UnusableDataError("class weights need at least one labelled row")
    ratio = n_positive / (n_negative + n_positive) + margin
    return ClassWeights(ratio, 1.0 - ratio)


def require_non_negative(weights: ClassWeights) -> ClassWeights:
    """Reject negative weights, which reward errors and occur when nearly all rows are positive."""
    if min(weights) < 0:
        raise UnusableDataError(f"a class weight would be negative: {weights}")
    return weights


def require_both_classes(n_negative: int, n_positive: int) -> None:
    """Raise unless the training set contains both classes."""
    if not (n_negative and n_positive):
        raise UnusableDataError(
            f"training needs both classes, but has {n_negative} negative "
            f"and {n_positive} positive rows"
        )


def class_counts(df: DataFrame, label_col: str = "label") -> tuple[int, int]:
    """Return the negative and positive row counts."""
    return tuple(
        df.agg(count_if(col(label_col) == 0), count_if(col(label_col) == 1)).first()
    )


def class_balance_summary(
    df: DataFrame, label_col: str, margin: float = BALANCING_MARGIN
) -> DataFrame:
    """Return one row with the labelled, negative and unlabelled counts and the balancing ratio."""
    n_rows = count_if(col(label_col).isin(0, 1))
    n_negative = count_if(col(label_col) == 0)
    return df.agg(
        n_rows.alias("n_rows"),
        n_negative.alias("n_negative"),
        (count("*") - n_rows).alias("n_skipped"),
        (try_divide(n_rows - n_negative, n_rows) + margin).alias("ratio"),
    )


def label_distribution(df: DataFrame) -> DataFrame:
    """Count rows per ``label`` and rank the labels by descending count."""
    rank_window = Window.orderBy(desc("n_rows"), asc_nulls_last("label"))
    counts_df = df.groupBy("label").agg(count("*").alias("n_rows"))
    return counts_df.select(
        row_number().over(rank_window).alias("place"), "label", "n_rows"
    )
