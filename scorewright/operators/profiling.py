"""Per-feature statistics computed from the active (explicitly stored) vector entries only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from scorewright.frames import create_small_dataframe
from scorewright.functions.numeric import is_finite
from scorewright.functions.vectors import (
    ROW_MARKER,
    get_feature_names,
    explode_active_entries,
)
from scorewright.operators.quantiles import (
    POINTS_PER_SKETCH,
    explode_sketches,
    build_quantile_sketches,
)


def profile_features(df: DataFrame) -> DataFrame:
    """Compute each feature's null, non-finite and negative counts and its finite min and max."""
    finite_value = when(is_finite("value"), col("value"))
    active_stats = (
        df.select(explode_active_entries())
        .groupBy("index")
        .agg(
            count("*").alias("n_stored"),
            count_if(isnull("value")).alias("n_null"),
            count_if(~is_finite("value")).alias("n_not_finite"),
            count_if(finite_value < 0).alias("n_negative"),
            F.min(finite_value).alias("lowest"),
            F.max(finite_value).alias("highest"),
        )
    )
    feature_stats = (
        _feature_name_table(df, get_feature_names(df))
        .join(active_stats, "index", "left")
        .fillna(0, ["n_stored", "n_null", "n_not_finite", "n_negative"])
        .withColumn("n_rows", df.agg(count("*")).scalar())
    )
    implicit_zero = when(col("n_stored") < col("n_rows"), 0.0)
    min_value = least("lowest", implicit_zero)
    max_value = greatest("highest", implicit_zero)
    return feature_stats.select(
        "feature",
        "n_null",
        "n_not_finite",
        expr("n_rows - n_null - n_not_finite").alias("n_finite"),
        "n_negative",
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        min_value.eqNullSafe(max_value).alias("is_constant"),
    )


def sketch_features(df: DataFrame) -> DataFrame:
    """Build quantile sketches of each feature's active entries, for :func:`cut_points`."""
    return build_quantile_sketches(
        df.select(explode_active_entries()), "value", ["index"]
    )


def cut_points(
    sketches: DataFrame, feature_names: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute each feature's equal-frequency bin boundaries, one ``threshold`` per ``cut_no``.

    Implicit zeros are added to the sketch as a single point with an exact weight. A cut's threshold
    is the smallest value whose cumulative weight reaches the cut's rank.
    """
    features = _feature_name_table(sketches, feature_names)
    is_marker = col("index") == ROW_MARKER
    total_weight = (
        sketches.where(is_marker).agg(F.sum("n_rows") * POINTS_PER_SKETCH).scalar()
    )
    zero_points = features.select(
        "index", lit(0.0).alias("value"), lit(0).alias("weight")
    )
    points = (
        explode_sketches(sketches.where(~is_marker), "value")
        .unionByName(zero_points, allowMissingColumns=True)
        .groupBy("index", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("total", total_weight)
    )

    feature_window = Window.partitionBy("index")
    implicit_zero_weight = col("total") - F.sum("weight").over(feature_window)
    weight = col("weight") + when(col("value") == 0, implicit_zero_weight).otherwise(0)
    ranked = points.withColumn("weight", weight).withColumn(
        "passed", F.sum("weight").over(feature_window.orderBy("value"))
    )
    first_cut = expr(f"(passed - weight) * {n_bins} div total + 1")
    last_cut = expr(f"least(passed * {n_bins} div total, {n_bins - 1})")
    cuts = when(first_cut <= last_cut, sequence(first_cut, last_cut)).cast("array<int>")
    return ranked.join(features, "index").select(
        "feature", explode(cuts).alias("cut_no"), col("value").alias("threshold")
    )


def _feature_name_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return create_small_dataframe(
        df.sparkSession, enumerate(names), "index int, feature string"
    )
