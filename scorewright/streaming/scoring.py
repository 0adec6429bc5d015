"""Streaming jobs that score customer snapshots with the latest valid logistic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from scorewright.frames import cached
from scorewright.functions.numeric import predicted_class
from scorewright.models.stored import latest_linear_scorer
from scorewright.run import Run
from scorewright.sources import catalog
from scorewright.sources.feature_tables import has_finite_features, assemble_features
from scorewright.streaming.redelivery import deduplicate_stream, use_rocksdb_state_store
from scorewright.streaming.sinks import (
    BatchPartitionedTable,
    UpsertTable,
    process_available_batches,
)


def stream_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming snapshot exactly once, even if it arrives late or is redelivered.

    Appends to ``scores``, or to ``quarantine`` if a feature is missing or not finite. The stream's
    state holds one id per snapshot and no features.
    """
    run = Run(spark, "stream_score", output_dir)
    scores_table = BatchPartitionedTable(run, "scores")
    quarantine_table = BatchPartitionedTable(run, "quarantine")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores_table.write(_accepted(batch_df), batch_id)
            quarantine_table.write(_rejected(batch_df), batch_id)

    scored_df = _scored_feed(spark, data_dir, files_per_batch)
    with use_rocksdb_state_store(spark):
        process_available_batches(
            run, deduplicate_stream(scored_df, "snapshot_id"), append_batch
        )
    return scores_table.read().select(
        "snapshot_id", "id", "model_id", "probability", "prediction"
    )


def stream_latest_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each customer's latest score by event time rather than arrival order.

    Upserts into ``latest_scores``, breaking ties on ``taken_at`` by the highest snapshot id.
    Snapshots with no timestamp or no score are deduplicated and written to ``quarantine``.
    """
    run = Run(spark, "stream_latest_score", output_dir)
    latest_table = UpsertTable(
        run, "latest_scores", key="id", newest_by=["taken_at", "snapshot_id"]
    )
    quarantine_table = BatchPartitionedTable(run, "quarantine")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            latest_table.upsert(_accepted(batch_df), batch_id)
            quarantine_table.write_unseen(_rejected(batch_df), batch_id, "snapshot_id")

    reason = coalesce("reason", when(isnull("taken_at"), "no_taken_at"))
    scored_df = _scored_feed(spark, data_dir, files_per_batch).withColumn(
        "reason", reason
    )
    process_available_batches(run, scored_df, upsert_batch)
    return latest_table.read().select("id", "snapshot_id", "probability", "prediction")


def _scored_feed(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    feed_df = catalog.stream_table(spark, data_dir, "customer_feed", files_per_batch)
    feature_names = catalog.snapshot_feature_names(feed_df)
    scorer = latest_linear_scorer(
        catalog.read_table(spark, data_dir, "linear_models"), len(feature_names)
    )
    features_df = assemble_features(feed_df, feature_names)
    probability = when(
        has_finite_features(features_df), scorer.to_probability(scorer.raw_score)
    )
    scored_df = features_df.select(
        *catalog.SNAPSHOT_COLUMNS,
        lit(scorer.model_id).cast("bigint").alias("model_id"),
        probability.alias("probability"),
    )
    return scored_df.withColumns(
        {
            "prediction": predicted_class(col("probability")),
            "reason": when(isnull("probability"), "bad_feature"),
        }
    )


def _accepted(scored_df: DataFrame) -> DataFrame:
    return scored_df.where(isnull("reason")).drop("reason")


def _rejected(scored_df: DataFrame) -> DataFrame:
    return scored_df.where(isnotnull("reason")).select(
        *catalog.SNAPSHOT_COLUMNS, "reason"
    )
