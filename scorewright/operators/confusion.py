"""Confusion matrix metrics. Inputs have a 0/1 ``label`` and a 0/1 ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# The (label, prediction) of each cell of a confusion matrix.
CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp``, ``tpr``, ``tnr`` and ``hard_auc`` per group.

    ``hard_auc``, the ROC AUC of the 0/1 predictions, equals the balanced accuracy. A rate is
    null if its class is missing. Streaming DataFrames are supported.
    """
    counts_df = predictions_df.groupBy(*group_cols).agg(
        *(
            expr(f"count_if(label = {label} and prediction = {prediction})").alias(cell)
            for cell, (label, prediction) in CELLS.items()
        )
    )
    tpr = expr("try_divide(tp, tp + fn)")
    tnr = expr("try_divide(tn, tn + fp)")
    return counts_df.withColumns({"tpr": tpr, "tnr": tnr, "hard_auc": (tpr + tnr) / 2})


def confusion_cells(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion matrix as four ``(label, prediction, n_rows)`` rows."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {cell}" for cell, (label, prediction) in CELLS.items()
    )
    stack_expr = expr(f"stack({len(CELLS)}, {stack_args})").alias(
        "label", "prediction", "n_rows"
    )
    return confusion_counts(predictions_df, group_cols).select(*group_cols, stack_expr)
