"""Select, assemble and validate features from typed tables with one column per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, when
from pyspark.sql.types import NumericType

from scorewright.errors import UnusableDataError
from scorewright.frames import prevent_inlining
from scorewright.functions.numeric import all_finite
from scorewright.functions.vectors import dense_features, quoted, sparse_features
from scorewright.sources import VALID


def feature_names_except(df: DataFrame, *excluded_cols: str) -> list[str]:
    """Return all column names except ``excluded_cols`` as features, in schema order."""
    return _require_numeric(
        df, [name for name in df.columns if name not in excluded_cols]
    )


def feature_names_between(
    df: DataFrame, n_leading: int, n_trailing: int, target: str
) -> list[str]:
    """Return the feature names between the leading and trailing columns; raise if one is the target."""
    feature_names = df.columns[n_leading : len(df.columns) - n_trailing]
    if target in feature_names:
        raise UnusableDataError(
            f"the feature positions include the target column {target!r}"
        )
    return _require_numeric(df, feature_names)


def with_label(df: DataFrame, target: str = "target") -> DataFrame:
    """Add a ``label`` column by casting the target to double."""
    return df.withColumn("label", col(quoted(target)).cast("double"))


def assemble_features(
    df: DataFrame, feature_names: Sequence[str], dense: bool = False
) -> DataFrame:
    """Replace the named columns with one ``features`` column, sparse unless ``dense`` is set."""
    passthrough_cols = [
        quoted(name) for name in df.columns if name not in feature_names
    ]
    features = (
        dense_features(feature_names).alias("features")
        if dense
        else sparse_features(feature_names)
    )
    return df.select(*passthrough_cols, features)


def has_finite_features(assembled_df: DataFrame) -> Column:
    """Return a predicate that is true when no feature, dense or sparse, is null, NaN or infinite."""
    is_dense = assembled_df.schema["features"].dataType.typeName() == "array"
    return all_finite(array_remove("features", 0.0) if is_dense else "features.values")


def labelled_rows(assembled_df: DataFrame, target: str = "target") -> DataFrame:
    """Add ``label`` and ``status``. A valid row has finite features and a target of 0 or 1."""
    status = (
        when(~has_finite_features(assembled_df), "bad_feature")
        .when(col("label").isin(0.0, 1.0), VALID)
        .otherwise("bad_target")
    )
    return with_label(assembled_df, target).withColumn(
        "status", prevent_inlining(status)
    )


def _require_numeric(df: DataFrame, feature_names: list[str]) -> list[str]:
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    non_numeric_cols = [name for name in feature_names if name not in numeric_cols]
    if non_numeric_cols:
        raise UnusableDataError(
            f"feature columns must be numeric: {', '.join(non_numeric_cols)}"
        )
    if not feature_names:
        raise UnusableDataError("the table has no feature columns")
    return feature_names
