"""Exact ROC curves and AUC, without sorting an entire group in a single task.

Inputs have a finite ``score``, a 0/1 ``label`` and the grouping columns ``by``. Rows are first
counted per distinct score, which collapses ties before the shuffle. Scores are range-bucketed into
buckets of similar row counts (the ``band`` column), so a window partition holds either one bucket
of one group or one summary row per bucket. Bucket boundaries come from a sample, but they only
affect load balancing, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from scorewright.frames import get_shuffle_parallelism
from scorewright.functions.numeric import DECISION_THRESHOLD

MIN_SCORE_BUCKETS = 128
SCORE_BUCKETS_PER_TASK = 4
BOUNDARY_SAMPLE_FRACTION = 0.02


def area_under_roc(
    scored: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` per group.

    AUC is the fraction of (positive, negative) pairs that are ranked correctly, with ties counting
    as one half. It is null if a class is missing. ``weight`` is each row's frequency weight.
    """
    counts = _with_tied_pair_credit(
        _with_partition_key(_counts_by_score(scored, by, weight), by)
    )
    bucket_totals = _merge_score_ranges(counts, ["cell", *by, "band"], "score")
    return _auc_from_totals(_merge_score_ranges(bucket_totals, by, "band"), by)


def compute_aucs(rows: DataFrame, score_cols: Sequence[Column]) -> list[float | None]:
    """Compute the AUC of each score column over the same labelled rows."""
    scored = rows.select(
        "label", posexplode(array(*score_cols)).alias("which", "score")
    )
    auc_by_index = dict(
        area_under_roc(scored, ["which"]).select("which", "auc").collect()
    )
    return [auc_by_index.get(index) for index in range(len(score_cols))]


def auc_from_score_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`area_under_roc` from ``positives`` and ``negatives`` counts per ``score``.

    Scores are not bucketed, so each group must have a bounded number of distinct scores.
    """
    return _auc_from_totals(
        _merge_score_ranges(_with_tied_pair_credit(counts), by, "score"), by
    )


def roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each two-class group's full ROC curve: ``point_no``, ``threshold``, ``fpr``, ``tpr``.

    There is one point per distinct score, in descending order, between the endpoints (0, 0) and
    (1, 1), which have a null threshold.
    """

    def make_point(
        point_no: Column, threshold: Column, fpr: Column, tpr: Column
    ) -> Column:
        fields = {"point_no": point_no, "threshold": threshold, "fpr": fpr, "tpr": tpr}
        return struct(*(value.alias(name) for name, value in fields.items()))

    point_no = col("scores_so_far")
    null_threshold = lit(None).cast("double")
    start = make_point(point_no - 1, null_threshold, lit(0.0), lit(0.0))
    end = make_point(point_no + 1, null_threshold, lit(1.0), lit(1.0))
    points = array(
        when(point_no == 1, start),
        make_point(point_no, col("score"), col("fpr"), col("tpr")),
        when(point_no == col("all_scores"), end),
    )
    return (
        cumulative_counts_by_score(scored, by)
        .select(*by, inline(points))
        .where("fpr is not null")
    )


def best_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes F1 for each two-class group, with its confusion matrix.

    Scores at or above the threshold are predicted positive. Ties go to the highest threshold.
    Also returns average precision and the F1 at the default threshold.
    """
    candidates = cumulative_counts_by_score(scored, by).selectExpr(
        "*",
        "positives_so_far as tp",
        "negatives_so_far as fp",
        "all_positives - positives_so_far as fn",
        "all_negatives - negatives_so_far as tn",
        f"int(score > {DECISION_THRESHOLD}) as by_default",
    )
    n_pred_pos = "sum(by_default * (positives + negatives))"
    metrics = candidates.groupBy(*by).agg(
        expr(
            "max(struct(2 * tp / (2 * tp + fp + fn) as f1, score, tn, fp, fn, tp)) as best"
        ),
        expr(
            f"2 * sum(by_default * positives) / ({n_pred_pos} + sum(positives)) as default_f1"
        ),
        expr("sum(tp / (tp + fp) * positives / all_positives) as average_precision"),
    )
    best_cols = (
        f"best.{name}" for name in ("score as threshold", "tn", "fp", "fn", "tp", "f1")
    )
    return metrics.selectExpr(*by, *best_cols, "default_f1", "average_precision")


def cumulative_counts_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute running totals, ``fpr`` and ``tpr`` per distinct score of each two-class group."""
    counts = _counts_by_score(scored, by).withColumn("scores", lit(1))
    totals = with_running_totals(counts, by, ("positives", "negatives", "scores"))
    rates = {
        "fpr": col("negatives_so_far") / col("all_negatives"),
        "tpr": col("positives_so_far") / col("all_positives"),
    }
    return totals.where("all_positives > 0 and all_negatives > 0").withColumns(rates)


def with_score_buckets(scored: DataFrame) -> DataFrame:
    """Add ``band``, the index of the score's approximate quantile bucket, in ascending order."""
    n_buckets = max(
        MIN_SCORE_BUCKETS,
        SCORE_BUCKETS_PER_TASK * get_shuffle_parallelism(scored.sparkSession),
    )
    probabilities = [bucket / n_buckets for bucket in range(1, n_buckets)]
    boundaries = scored.sample(BOUNDARY_SAMPLE_FRACTION, seed=0).approxQuantile(
        "score", probabilities, 0.5 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="band").transform(
        scored
    )
    return bucketed.withColumn("band", expr("coalesce(int(band), 0)"))


def with_running_totals(
    counts: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add a running total (``<name>_so_far``) and a group total (``all_<name>``) for each measure.

    Expects bucketed rows, one per group and distinct score. Totals accumulate by descending score.
    """
    bucket_keys = ["cell", *by, "band"]
    counts = _with_partition_key(counts, by)
    group_window = Window.partitionBy(*by)
    higher_buckets = group_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sums = counts.groupBy(*bucket_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = bucket_sums.select(
        *bucket_keys,
        *(F.sum(name).over(higher_buckets).alias(f"{name}_above") for name in measures),
        *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy(desc("score"))
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        f"{name}_so_far": zeroifnull(f"{name}_above") + F.sum(name).over(running_window)
        for name in measures
    }
    # The join and the window partition by the same keys, so the counts are shuffled only once.
    return counts.join(offsets.hint("shuffle_hash"), bucket_keys).withColumns(
        running_totals
    )


def _counts_by_score(
    scored: DataFrame, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    # Adding 0.0 normalizes -0.0 to 0.0, so both fall in the same bucket.
    bucketed = with_score_buckets(scored.withColumn("score", col("score") + 0.0))
    return bucketed.groupBy(*by, "band", "score").agg(
        expr(f"sum(if(label = 1, {weight}, 0)) as positives"),
        expr(f"sum(if(label = 0, {weight}, 0)) as negatives"),
    )


def _with_partition_key(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    # Sorts compare the first key fastest, so a hash of group and bucket is the first window key.
    return counts.withColumn("cell", xxhash64(*by, "band"))


def _with_tied_pair_credit(counts: DataFrame) -> DataFrame:
    """Initialize the concordant pair count ``wins`` with half credit for each tied pair.

    The column is a double because pair counts can overflow a 64-bit integer.
    """
    return counts.withColumn("wins", 0.5 * col("positives") * col("negatives"))


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's score ranges, crediting each positive for negatives in lower ranges."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding), lit(0)).cast(
        "double"
    )
    return (
        ranges.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _auc_from_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    n_pairs = col("positives").cast("double") * col("negatives")
    return totals.select(
        *by,
        col("positives").alias("n_positive"),
        col("negatives").alias("n_negative"),
        try_divide(least("wins", n_pairs), n_pairs).alias("auc"),
    )
