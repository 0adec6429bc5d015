"""Evaluation of past model runs from their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    min_by,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from scorewright.functions.numeric import is_finite
from scorewright.models.tuning import AUC_DECIMALS
from scorewright.operators import ranking, sketched_roc
from scorewright.operators.confusion import confusion_cells, confusion_counts
from scorewright.run import Run
from scorewright.sources import catalog

MAX_PLOTTED_POINTS = 1000
MAX_LISTED_RUNS = 1000

BY_RUN = ["run_id"]


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (prediction, label) pair of each labelled score, for hard-label metrics."""
    scored = _read_labelled_scores(spark, data_dir)
    return scored.select("run_id", "prediction", col("label").cast("double"))


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact AUC from its raw scores."""
    return _raw_score_aucs(catalog.read_table(spark, data_dir, "score_log"))


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC from its probabilities to within 0.0014, in one low-cost pass."""
    sketches = sketched_roc.sketch_scores_by_class(
        _read_labelled_scores(spark, data_dir), BY_RUN
    )
    return sketched_roc.approx_area_under_roc(sketches, BY_RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each two-class run's full ROC curve, with a point for every distinct probability."""
    return ranking.roc_points(_read_labelled_scores(spark, data_dir), BY_RUN)


def roc_curve_thinned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downsample each run's ROC curve to at most 1,000 exact points for plotting."""
    run = Run(spark, "roc_curve_thinned", output_dir)
    scored = _read_labelled_scores(spark, data_dir)
    sketches = sketched_roc.sketch_scores_by_class(scored, BY_RUN)
    thresholds = sketched_roc.plotting_thresholds(sketches, BY_RUN, MAX_PLOTTED_POINTS)
    return sketched_roc.roc_points_at(
        scored, BY_RUN, run.save("thresholds", thresholds)
    )


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC from its 0/1 predictions, which equals its balanced accuracy."""
    counts = confusion_counts(_read_labelled_scores(spark, data_dir), BY_RUN)
    return counts.select("run_id", "tpr", "tnr", "hard_auc")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by actual and predicted class, including zero counts."""
    return confusion_cells(_read_labelled_scores(spark, data_dir), BY_RUN)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all recorded runs by probability AUC, also reporting raw-score and hard-label AUC.

    The three differ because hard predictions discard ranking information, and because tree and
    naive Bayes raw scores do not order rows the same way as their probabilities.
    """
    metrics = {"auc": "probability", "raw_auc": "raw_score", "hard_auc": "prediction"}
    scores = posexplode(array(*metrics.values())).alias("measure", "score")
    scored = (
        _read_labelled_scores(spark, data_dir)
        .where(is_finite("raw_score"))
        .select("run_id", "label", scores)
    )
    aucs = ranking.area_under_roc(scored, ["run_id", "measure"])
    run_metrics = aucs.groupBy("run_id").agg(
        F.max(col("n_positive") + col("n_negative")).alias("n_rows"),
        *(
            F.max(when(col("measure") == index, col("auc"))).alias(name)
            for index, name in enumerate(metrics)
        ),
    )

    # The unpartitioned window holds only one row per run, regardless of the score log's size.
    rank = F.rank().over(Window.orderBy(F.round("auc", AUC_DECIMALS).desc_nulls_last()))
    runs = catalog.read_table(spark, data_dir, "model_runs")
    return runs.join(run_metrics, "run_id", "left").select(
        "run_id",
        "family",
        zeroifnull("n_rows").alias("n_rows"),
        *metrics,
        when(isnotnull("auc"), rank).alias("place"),
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate with the highest mean fold AUC per search; ties go to the first."""
    runs = catalog.read_table(spark, data_dir, "model_runs")
    search_runs = runs.where(isnotnull("search_id") & isnotnull("candidate"))
    score_log = _push_down_run_filter(
        search_runs, catalog.read_table(spark, data_dir, "score_log")
    )
    candidates = (
        search_runs.join(_raw_score_aucs(score_log), "run_id", "left")
        .groupBy("search_id", "candidate")
        .agg(
            min_by("reg_param", "run_id").alias("reg_param"),
            min_by("elastic_net", "run_id").alias("elastic_net"),
            count("auc").cast("int").alias("n_folds"),
            avg("auc").alias("mean_auc"),
        )
        .where(col("n_folds") > 0)
    )
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round("mean_auc", AUC_DECIMALS).desc(), "candidate"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") == 1).drop("place")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_labelled_scores(
        catalog.read_table(spark, data_dir, "score_log")
    )


def _raw_score_aucs(score_log: DataFrame) -> DataFrame:
    scored = score_log.where(col("label").isin(0, 1) & is_finite("raw_score"))
    return ranking.area_under_roc(
        scored.withColumnRenamed("raw_score", "score"), BY_RUN
    )


def _push_down_run_filter(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Push a ``run_id`` filter down to the scan for few runs; otherwise rely on the later join."""
    run_ids = [run.run_id for run in runs.select("run_id").take(MAX_LISTED_RUNS + 1)]
    return (
        scores.where(col("run_id").isin(run_ids))
        if len(run_ids) <= MAX_LISTED_RUNS
        else scores
    )
