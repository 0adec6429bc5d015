"""Exact Kolmogorov-Smirnov distances between a baseline and each day, for every feature.

Only stored values are counted; implicit zeros are derived from the row counts. The largest gap
between two empirical CDFs is at or next to a step of either, so only each day's values are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from scorewright.functions.numeric import is_finite
from scorewright.functions.vectors import (
    ROW_MARKER,
    get_feature_names,
    explode_active_entries,
)
from scorewright.operators.ranking import with_score_buckets, with_running_totals
from scorewright.run import Run


def daily_drift_distances(
    run: Run, baseline_df: DataFrame, daily_df: DataFrame
) -> DataFrame:
    """Compute value counts and the KS ``distance`` from the baseline per ``day`` and ``feature``.

    Null and non-finite values count as missing. The distance is null if either side has no values.
    """
    feature_names = get_feature_names(baseline_df)
    undated_df = baseline_df.select(lit(None).cast("date").alias("day"), "features")
    entries_df = undated_df.union(daily_df.select("day", "features")).select(
        "day", explode_active_entries()
    )
    score = when(is_finite("value"), col("value") + 0.0).alias("score")
    value_counts_df = run.save(
        "value_counts", entries_df.groupBy("day", "index", score).count()
    )

    is_marker = col("index") == ROW_MARKER
    all_indices = explode(sequence(lit(0), lit(len(feature_names) - 1))).alias("index")
    row_counts_df = value_counts_df.where(is_marker).select(
        "day", all_indices, col("count").alias("n_rows")
    )
    totals_df = (
        row_counts_df.unionByName(
            value_counts_df.where(~is_marker), allowMissingColumns=True
        )
        .groupBy("day", "index")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr("coalesce(sum(count) filter (where score is null), 0) as n_missing"),
            expr("coalesce(sum(count) filter (where score != 0), 0) as n_nonzero"),
        )
    )
    zero_counts_df = totals_df.selectExpr(
        "day", "index", "0d", "n_rows - n_missing - n_nonzero"
    )
    distances_df = _ks_distances(
        with_score_buckets(
            value_counts_df.where(~is_marker).where("score != 0").union(zero_counts_df)
        )
    )

    baseline_totals_df = totals_df.where("day is null").selectExpr(
        "index", "n_rows - n_missing as n_baseline"
    )
    daily_totals_df = totals_df.where("day is not null").join(
        baseline_totals_df, "index", "left"
    )
    return daily_totals_df.join(distances_df, ["day", "index"], "left").select(
        "day",
        lit(feature_names)[col("index")].alias("feature"),
        zeroifnull("n_baseline").alias("n_baseline"),
        expr("n_rows - n_missing as n_present"),
        "n_missing",
        "distance",
    )


def _ks_distances(counts_df: DataFrame) -> DataFrame:
    baseline_counts_df = counts_df.groupBy("index", "band", "score").agg(
        expr("sum(if(day is null, count, 0)) as usual")
    )
    baseline_df = with_running_totals(baseline_counts_df, ["index"], ["usual"]).drop(
        "band", "cell"
    )
    daily_df = with_running_totals(
        counts_df.where("day is not null"), ["day", "index"], ["count"]
    )
    cdf_diffs = (
        f"abs(try_divide(count_so_far - {exclude_current} * count, all_count)"
        f" - try_divide(usual_so_far - {exclude_current} * usual, all_usual))"
        for exclude_current in (0, 1)
    )
    ks_distance = F.max(greatest(*map(expr, cdf_diffs))).alias("distance")
    return (
        daily_df.join(baseline_df, ["index", "score"])
        .groupBy("day", "index")
        .agg(ks_distance)
    )
