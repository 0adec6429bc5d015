"""Sparse vector expressions for the ``features`` column.

Features are stored as ``struct<indices: array<int>, values: array<double>>`` with ascending
zero-based indices; a missing index means 0. Unlike an MLlib vector, the struct works with SQL
functions, and unlike a dense array, its cost scales with the number of stored values. The feature
count and any feature names are kept in the column metadata.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_remove,
    expr,
    struct,
    transform,
    zip_with,
)

from scorewright.functions.numeric import array_literal, array_sum, constant_array

# Sentinel index of an extra entry with value 1, used to count rows while aggregating their values.
ROW_MARKER = -1

# Largest term that can be added and subtracted again without noticeable loss of precision.
_LARGEST_SHARED_TERM = 1e3


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def dense_features(names: Sequence[str]) -> Column:
    """Assemble the named numeric columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def sparse_features(names: Sequence[str]) -> Column:
    """Assemble numeric columns into sparse ``features``, storing nulls and NaN but not zeros."""
    indices = ", ".join(
        f"if({quoted(name)} = 0, -1, {index})" for index, name in enumerate(names)
    )
    features = struct(
        array_remove(expr(f"array({indices})"), -1).alias("indices"),
        array_remove(dense_features(names), 0.0).alias("values"),
    )
    return features.alias(
        "features", metadata={"width": len(names), "names": list(names)}
    )


def to_dense_array(n_features: int) -> Column:
    """Convert sparse ``features`` to a dense array of length ``n_features``."""
    prev_index = "nvl(get(features.indices, n - 1), -1)"
    gaps = f"transform(features.indices, (own, n) -> own - 1 - {prev_index})"
    runs = f"zip_with({gaps}, features.values, (n, own) -> array_append(array_repeat(0d, n), own))"
    trailing_zeros = (
        f"array_repeat(0d, {n_features} - 1 - nvl(array_max(features.indices), -1))"
    )
    return expr(f"concat(flatten({runs}), {trailing_zeros})")


def required_num_features() -> Column:
    """Return an aggregate for the minimum feature count that covers every stored index."""
    return expr("coalesce(max(array_max(features.indices)) + 1L, 0)")


def with_num_features(df: DataFrame, n_features: int) -> DataFrame:
    """Set the feature count in the column metadata, for sources that infer it from the data."""
    return df.withMetadata("features", {"width": n_features})


def with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Set the feature names in the column metadata, for sources that infer them from the data."""
    return df.withMetadata("features", {"width": len(names), "names": list(names)})


def get_num_features(df: DataFrame) -> int:
    """Return the number of features, including implicit zeros."""
    return df.schema["features"].metadata["width"]


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the columns that the features were assembled from."""
    return df.schema["features"].metadata["names"]


def explode_active_entries() -> Column:
    """Explode into one ``(index, value)`` per stored value, plus one ``ROW_MARKER`` per row."""
    indices = f"concat(array({ROW_MARKER}), features.indices)"
    values = "concat(array(1d), features.values)"
    return expr(f"inline(arrays_zip({indices}, {values})) as (index, value)")


def map_active_entries(term_fn: Callable[[Column, Column], Column]) -> Column:
    """Return an array of ``term_fn(index, value)`` for each stored value."""
    return zip_with("features.indices", "features.values", term_fn)


def dot(weights: np.ndarray) -> Column:
    """Compute the dot product of the features and a dense weight vector."""
    product = f"(index, value) -> value * {array_literal(weights)}[index]"
    products = f"zip_with(features.indices, features.values, {product})"
    return expr(f"aggregate({products}, 0d, (total, product) -> total + product)")


def sum_terms(
    term_fn: Callable[[Column, Column], Column], zero_terms: np.ndarray
) -> Column:
    """Sum ``term_fn(index, value)`` over all features, evaluating it only on stored values.

    ``zero_terms`` holds each feature's term for the value 0. Their sum is the baseline for an empty
    row, and each stored value replaces its own baseline term. Terms too large to cancel precisely
    are excluded from the baseline and added only to rows where the feature is not stored.
    """
    is_large = np.abs(zero_terms) > _LARGEST_SHARED_TERM
    baseline = np.where(is_large, 0.0, zero_terms)
    baseline_array = constant_array(baseline)
    deltas = map_active_entries(
        lambda index, value: term_fn(index, value) - baseline_array[index]
    )
    total = array_sum(deltas) + float(baseline.sum())
    if not is_large.any():
        return total
    missing = array_except(
        constant_array(np.flatnonzero(is_large), "int"), "features.indices"
    )
    return total + array_sum(
        transform(missing, lambda index: constant_array(zero_terms)[index])
    )


def centred_dot(centres: np.ndarray, weights: np.ndarray) -> Column:
    """Compute the dot product of ``features - centres`` and the weights without densifying."""
    centre_array = constant_array(centres)
    weight_array = constant_array(weights)
    return sum_terms(
        lambda index, value: (value - centre_array[index]) * weight_array[index],
        -centres * weights,
    )
