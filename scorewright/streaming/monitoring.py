"""Streaming evaluation metrics for each run, updated as scored rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from scorewright.functions.dates import utc_date
from scorewright.operators.confusion import confusion_counts
from scorewright.operators.sketched_roc import (
    sketch_scores_by_class,
    approx_area_under_roc,
)
from scorewright.run import Run
from scorewright.sources import catalog
from scorewright.streaming.sinks import (
    DailyPartitionedTable,
    SnapshotStore,
    process_available_batches,
)


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Compute a confusion matrix per run and UTC day. Late rows update the day they were scored on.

    Upserts the changed rows into ``daily_confusion``. The state is four counters per run and day.
    """
    run = Run(spark, "stream_daily_confusion", output_dir)
    table = DailyPartitionedTable(
        run, "daily_confusion", key="run_id", day="score_date"
    )
    labelled_df = _stream_labelled_scores(spark, data_dir, files_per_batch).where(
        isnotnull("scored_at")
    )
    dated_df = labelled_df.withColumn("score_date", utc_date(labelled_df, "scored_at"))
    counts_df = confusion_counts(dated_df, ["run_id", "score_date"]).drop("tpr", "tnr")
    process_available_batches(run, counts_df, table.upsert, mode="update")
    return table.read(counts_df.schema)


def stream_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.0014 without storing its rows.

    Publishes ``auc`` after every batch. The state is a quantile sketch per run and class.
    """
    run = Run(spark, "stream_auc", output_dir)
    auc_store = SnapshotStore(run, "auc")

    def publish_auc(sketches_df: DataFrame, batch_id: int) -> None:
        auc_store.write(approx_area_under_roc(sketches_df, ["run_id"]), batch_id)

    labelled_df = _stream_labelled_scores(spark, data_dir, files_per_batch)
    process_available_batches(
        run,
        sketch_scores_by_class(labelled_df, ["run_id"]),
        publish_auc,
        mode="complete",
    )
    return auc_store.latest()


def _stream_labelled_scores(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return catalog.filter_labelled_scores(
        catalog.stream_table(spark, data_dir, "score_log", files_per_batch)
    )
