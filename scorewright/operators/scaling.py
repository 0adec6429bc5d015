"""Standardization of dense and sparse features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when, zeroifnull, zip_with

from scorewright.functions.vectors import ROW_MARKER
from scorewright.operators.lookup import lookup_slot_values
from scorewright.operators.moments import Moments

SCALER_SCHEMA = "feature string, n_rows bigint, mean double, std double"


def scaler_rows(feature_names: Sequence[str], moments: Moments) -> Iterator[tuple]:
    """Yield one ``SCALER_SCHEMA`` row per feature; mean and std are null for empty input."""
    for name, mean, std in zip(feature_names, moments.mean, moments.std, strict=True):
        yield (
            (name, moments.n_rows, mean, std)
            if moments.n_rows
            else (name, 0, None, None)
        )


def with_standardized_vector(vectors: DataFrame) -> DataFrame:
    """Add ``standardized``: the MLlib ``vector`` scaled to mean 0 and std 1 over these rows."""
    if vectors.isEmpty():
        return vectors.withColumn("standardized", col("vector"))
    return fit_scaler(vectors).transform(vectors)


def fit_scaler(vectors: DataFrame) -> StandardScalerModel:
    """Fit the scaler used by :func:`with_standardized_vector`. The input must not be empty."""
    return StandardScaler(
        withMean=True, inputCol="vector", outputCol="standardized"
    ).fit(vectors)


def with_scaled_features(
    df: DataFrame, key_col: str, moments_df: DataFrame
) -> DataFrame:
    """Add ``scaled``: each active entry divided by its feature's std, or 0 if the std is 0.

    Values are not centred, which preserves sparsity. ``moments_df`` holds the ``sparse_moments`` of
    ``df`` and is read twice. It is never fully collected, so any number of features is supported.
    """
    is_marker = col("index") == ROW_MARKER
    n_rows, max_index = moments_df.agg(
        zeroifnull(F.max(when(is_marker, col("n_stored")))), zeroifnull(F.max("index"))
    ).first()
    n_stored = col("n_stored")
    sum_sq_dev = col("squares") + col("mean") ** 2 * (n_stored / n_rows) * (
        n_rows - n_stored
    )
    scales = moments_df.where(~is_marker & (sum_sq_dev > 0)).select(
        col("index").alias("slot"), sqrt((n_rows - 1) / sum_sq_dev).alias("scale")
    )
    df = lookup_slot_values(df, key_col, col("features.indices"), scales, max_index + 1)
    scaled = zip_with("features.values", "scale", lambda value, scale: value * scale)
    return df.withColumn("scaled", scaled).drop("scale")
