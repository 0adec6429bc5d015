"""ROC metrics from quantile sketches, for score logs too large to rank exactly.

Inputs have a finite ``score``, a 0/1 ``label`` and the grouping columns ``by``. Only sketches and
counts are shuffled. The error bounds hold regardless of ties or skew in the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    collect_list,
    count,
    desc,
    expr,
    lit,
    size,
    sort_array,
    spark_partition_id,
)

from scorewright.operators.lookup import salted_join
from scorewright.operators.quantiles import (
    POINTS_PER_SKETCH,
    explode_sketches,
    build_quantile_sketches,
)
from scorewright.operators.ranking import auc_from_score_counts

# Each group has about 8 kB of thresholds.
MAX_BROADCAST_GROUPS = 8000


def sketch_scores_by_class(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build bounded-size score sketches per group and class. Supports streaming input."""
    return build_quantile_sketches(scored, "score", [*by, "label"])


def approx_area_under_roc(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and approximate ``auc`` per group.

    ``sketches`` is the output of :func:`sketch_scores_by_class`. The counts are exact. The AUC
    error is at most 0.0014, the sum of the two classes' rank errors.
    """
    counts = (
        explode_sketches(sketches, "score")
        .groupBy(*by, "score")
        .agg(
            expr("sum(if(label = 1, weight, 0)) as positives"),
            expr("sum(if(label = 0, weight, 0)) as negatives"),
        )
    )
    return auc_from_score_counts(counts, by).withColumns(
        {
            name: expr(f"{name} div {POINTS_PER_SKETCH}")
            for name in ("n_positive", "n_negative")
        }
    )


def plotting_thresholds(
    sketches: DataFrame, by: Sequence[str], max_points: int
) -> DataFrame:
    """Select sorted ``thresholds`` giving each two-class group at most ``max_points`` ROC points.

    The thresholds are evenly spaced quantiles of both classes, plus the maximum score. For 1,000
    points, less than 0.5% of either class lies strictly between adjacent thresholds.
    """
    class_window = Window.partitionBy(*by, "label")
    running_window = class_window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, 0
    )
    points = explode_sketches(sketches, "score").withColumns(
        {
            "passed": F.sum("weight").over(running_window),
            "total": F.sum("weight").over(class_window),
            "highest": F.max("highest").over(class_window),
        }
    )
    n_cuts = max_points // 2 - 1
    cuts = points.where(
        f"passed * {n_cuts} div total > (passed - weight) * {n_cuts} div total"
    )
    thresholds = array_union(collect_list("score"), array(F.max("highest")))
    groups = cuts.groupBy(*by).agg(
        sort_array(thresholds).alias("thresholds"),
        expr("min(label) < max(label) as has_both_classes"),
    )
    return groups.where("has_both_classes").drop("has_both_classes")


def roc_points_at(
    scored: DataFrame, by: Sequence[str], thresholds: DataFrame
) -> DataFrame:
    """Compute the exact ``threshold``, ``fpr`` and ``tpr`` at the minimum score of each bucket.

    ``thresholds``, the materialized output of :func:`plotting_thresholds`, defines the buckets.
    """
    n_groups, max_thresholds = thresholds.agg(
        count("*"), F.max(size("thresholds"))
    ).first()
    if n_groups <= MAX_BROADCAST_GROUPS:
        joined = scored.join(broadcast(thresholds), list(by))
    else:
        joined = salted_join(scored, thresholds, by, salt=spark_partition_id())

    # Binary search for the number of thresholds at or below the score, one bit at a time.
    joined = joined.withColumn("stretch", lit(0))
    for bit in reversed(range((max_thresholds or 0).bit_length())):
        probe = f"stretch + {2**bit}"
        meets_threshold = f"get(thresholds, {probe} - 1) <= score"
        joined = joined.withColumn(
            "stretch", expr(f"if({meets_threshold}, {probe}, stretch)")
        )
    counts = joined.groupBy(*by, "stretch").agg(
        expr("min(score) + 0d as threshold"),
        expr("count_if(label = 0) as negatives"),
        expr("count_if(label = 1) as positives"),
    )

    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(desc("stretch"))
    rates = [
        (
            F.sum(count_col).over(running_window) / F.sum(count_col).over(group_window)
        ).alias(rate)
        for rate, count_col in (("fpr", "negatives"), ("tpr", "positives"))
    ]
    return counts.select(*by, "threshold", *rates)
