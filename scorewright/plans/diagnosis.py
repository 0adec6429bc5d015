"""Model diagnostics: threshold tuning, AUC significance tests, feature importance and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, max_by, sequence

from scorewright.frames import create_small_dataframe, spread_over
from scorewright.functions.dates import utc_date
from scorewright.functions.vectors import get_num_features
from scorewright.models import importance, stored
from scorewright.operators import ranking
from scorewright.operators.drift import daily_drift_distances
from scorewright.operators.lookup import lookup_join
from scorewright.operators.paired_auc import compare_runs
from scorewright.operators.screening import valid_cached
from scorewright.run import Run
from scorewright.sources import catalog
from scorewright.sources.feature_tables import feature_names_except, assemble_features


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1-optimal threshold and the average precision of each two-class run."""
    scored = catalog.filter_labelled_scores(
        catalog.read_table(spark, data_dir, "score_log")
    )
    return ranking.best_thresholds(scored, ["run_id"])


def auc_difference_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each pair of hold-out runs for a significant AUC difference on their shared customers.

    Scores are deduplicated to the latest one logged per run and customer.
    """
    run = Run(spark, "auc_difference_test", output_dir)
    runs = catalog.read_table(spark, data_dir, "model_runs").where("search_id is null")
    scored = catalog.filter_labelled_scores(
        catalog.read_table(spark, data_dir, "score_log")
    )
    holdout = lookup_join(
        scored, runs.select("run_id"), ["run_id"], col("score_id"), "left_semi"
    )
    latest_exprs = (max_by(name, "score_id").alias(name) for name in ("score", "label"))
    return compare_runs(run, holdout.groupBy("run_id", "id").agg(*latest_exprs))


def permutation_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the drop in each valid tree model's AUC when one feature is permuted.

    Each valid CSV line takes the feature's value from the next line in hash order.
    """
    run = Run(spark, "permutation_importance", output_dir)
    with valid_cached(run, catalog.customer_lines(spark, data_dir)) as lines:
        labelled = lines.select("line_id", "label", "features")
        paired = run.save(
            "paired_lines", importance.with_next_features(labelled, "line_id")
        )
    # Rows are ranked only by the sum of their leaf values, so the model family does not matter.
    models = catalog.read_table(spark, data_dir, "tree_models").withColumn(
        "family", lit("tree")
    )
    valid_models = stored.sound_models(
        run, stored.validate_tree_models(models, get_num_features(paired))
    )

    keys = ["model_id", "feature_no"]
    aucs = create_small_dataframe(
        spark, [], "model_id bigint, feature_no int, auc double"
    )
    n_tasks = 1
    for model_batch in stored.batch_models(valid_models):
        n_tasks = max(n_tasks, importance.num_scoring_tasks(paired, model_batch))
        scores = importance.compute_permutation_scores(paired, model_batch)
        aucs = aucs.union(ranking.area_under_roc(scores, keys).select(*keys, "auc"))
    with spread_over(spark, n_tasks):
        aucs = run.save("areas", aucs)

    feature_no = explode(sequence(lit(1), lit(get_num_features(paired)))).alias(
        "feature_no"
    )
    baseline = aucs.where(col("feature_no") == importance.BASELINE_FEATURE_NO).drop(
        "feature_no"
    )
    return (
        valid_models.join(baseline, "model_id", "left")
        .select("model_id", feature_no, "auc")
        .join(aucs.withColumnRenamed("auc", "shuffled_auc"), keys, "left")
        .withColumn("shuffled_auc", coalesce("shuffled_auc", "auc"))
        .withColumn("importance", col("auc") - col("shuffled_auc"))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure drift between received snapshots and the labelled baseline per UTC day and feature.

    The distance is the Kolmogorov-Smirnov statistic. Snapshots are deduplicated by ``snapshot_id``.
    """
    labelled = catalog.read_table(spark, data_dir, "satisfaction")
    feed = catalog.read_table(spark, data_dir, "customer_feed")
    feature_names = feature_names_except(labelled, "id", "target")
    dated = assemble_features(feed, feature_names).withColumn(
        "day", utc_date(feed, "received_at")
    )
    snapshots = dated.select("snapshot_id", "day", "features").dropDuplicates(
        ["snapshot_id"]
    )
    run = Run(spark, "feature_drift", output_dir)
    distances = daily_drift_distances(
        run, assemble_features(labelled, feature_names), snapshots
    )
    return distances.withColumnsRenamed({"day": "feed_date", "n_present": "n_feed"})
