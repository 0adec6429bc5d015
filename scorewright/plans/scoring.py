"""Scoring unseen data with fitted models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull

from scorewright.frames import create_small_dataframe
from scorewright.functions.numeric import predicted_class
from scorewright.models import stored
from scorewright.models.logistic import apply_scoring_model, fit_scoring_model
from scorewright.models.multinomial_bayes import MultinomialBayes, count_totals
from scorewright.operators.screening import set_aside, drop_parsed_text
from scorewright.operators.splitting import TRAIN, held_out_rows, with_holdout
from scorewright.operators.staging import stage_for_training
from scorewright.run import Run
from scorewright.settings import HOLDOUT_TRAIN_PERCENT, RIDGE, SMOOTHING
from scorewright.sources import catalog
from scorewright.sources.feature_tables import assemble_features

SCORE_SCHEMA = (
    "model_id bigint, snapshot_id bigint, id bigint, raw_score double, probability double, "
    "prediction double"
)


def batch_score_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed snapshot once per valid logistic model, using that model's scaling.

    Writes ``scores``. Snapshots with a missing or non-finite feature are kept with null scores.
    """
    feed_df = catalog.read_table(spark, data_dir, "customer_feed")
    feature_cols = catalog.snapshot_feature_names(feed_df)
    models_df = catalog.read_table(spark, data_dir, "linear_models")
    return _score_feed(
        Run(spark, "batch_score_linear", output_dir),
        assemble_features(feed_df, feature_cols),
        stored.validate_linear_models(models_df, len(feature_cols)),
        stored.linear_scorer,
    )


def batch_score_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed snapshot once per valid tree, forest and boosted ensemble.

    Writes ``scores``. Snapshots with a missing or non-finite feature are kept with null scores.
    """
    feed_df = catalog.read_table(spark, data_dir, "customer_feed")
    feature_cols = catalog.snapshot_feature_names(feed_df)
    models_df = catalog.read_table(spark, data_dir, "tree_models")
    return _score_feed(
        Run(spark, "batch_score_trees", output_dir),
        assemble_features(feed_df, feature_cols, dense=True),
        stored.validate_tree_models(models_df, len(feature_cols)),
        stored.tree_scorer,
    )


def fit_save_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the ridge model, save it as ``model``, reload it and score the feed snapshots.

    The saved model includes the feature order and the scaling fitted on the training data, so the
    feed is the only other input needed for scoring.
    """
    run = Run(spark, "fit_save_score", output_dir)
    vectors_df = stage_for_training(run, catalog.customers(spark, data_dir))
    fit_scoring_model(vectors_df, RIDGE).write().overwrite().save(run.path("model"))

    feed_df = catalog.read_table(spark, data_dir, "customer_feed")
    scored_df = apply_scoring_model(
        PipelineModel.load(run.path("model")), feed_df, "snapshot_id", "id"
    )
    return scored_df.distinct().withColumn(
        "prediction", predicted_class(col("probability"))
    )


def multinomial_bayes_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train multinomial naive Bayes on 60% of the sparse lines and score the holdout set."""
    run = Run(spark, "multinomial_bayes_holdout", output_dir)
    parsed_df = drop_parsed_text(catalog.usage_lines(spark, data_dir, counts_only=True))
    split_df = with_holdout(parsed_df, "line_id", HOLDOUT_TRAIN_PERCENT)
    valid_df = set_aside(run, run.save("vectors", split_df))
    bayes = MultinomialBayes(run.save("totals", count_totals(valid_df)))

    log_odds = col("evidence")[0] + bayes.prior_log_odds([TRAIN], SMOOTHING)
    return (
        bayes.with_evidence(held_out_rows(valid_df), "line_id", [TRAIN], [SMOOTHING])
        .select("line_id", "label", log_odds.alias("log_odds"))
        .withColumn("prediction", (col("log_odds") > 0).cast("double"))
    )


def _score_feed(
    run: Run,
    feed_df: DataFrame,
    checked_models_df: DataFrame,
    make_scorer: Callable[[Row], stored.Scorer],
) -> DataFrame:
    valid_models = stored.sound_models(run, checked_models_df)
    scores_df = create_small_dataframe(run.spark, [], SCORE_SCHEMA)
    for batch_df in stored.score_in_model_batches(
        feed_df, ["snapshot_id", "id"], valid_models, make_scorer
    ):
        scores_df = scores_df.unionByName(batch_df)
    scores_df = run.save("scores", scores_df)

    n_unscored = (
        scores_df.where(isnull("raw_score"))
        .agg(count_distinct("snapshot_id"))
        .first()[0]
    )
    run.log.warning(
        "%d snapshots have missing or non-finite features and no score", n_unscored
    )
    return scores_df
