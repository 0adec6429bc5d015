"""Streaming ingestion of training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from scorewright.frames import cached
from scorewright.operators.balancing import BALANCING_MARGIN
from scorewright.operators.screening import rejected_lines, drop_parsed_text
from scorewright.run import Run
from scorewright.sources import VALID, catalog
from scorewright.sources.csv_lines import SKIPPED_STATUSES, parse_csv_lines, typed_rows
from scorewright.streaming.sinks import BatchPartitionedTable, process_available_batches


def stream_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = catalog.FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new CSV lines with the declared schema and return row and class counts per file.

    Appends valid lines to ``customers`` and rejected ones to ``quarantine``. Blank lines and
    headers are skipped.
    """
    run = Run(spark, "stream_csv_load", output_dir)
    layout = catalog.CUSTOMER_CSV_LAYOUT
    customers_sink = BatchPartitionedTable(run, "customers")
    quarantine_sink = BatchPartitionedTable(run, "quarantine")
    file_counts_sink = BatchPartitionedTable(run, "file_counts")

    status = col("status")
    count_conditions = {
        "n_loaded": status == VALID,
        "n_positive": (status == VALID) & (col("label") == 1),
        "n_rejected": ~status.isin(VALID, *SKIPPED_STATUSES),
        "n_skipped": status.isin(*SKIPPED_STATUSES),
    }

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = drop_parsed_text(parse_csv_lines(batch_df, layout)).drop("kinds")
        with cached(parsed_df):
            customers_sink.write(
                typed_rows(parsed_df, layout.declared_columns), batch_id
            )
            quarantine_sink.write(rejected_lines(parsed_df, SKIPPED_STATUSES), batch_id)
            count_exprs = [
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
            file_counts_sink.write(
                parsed_df.groupBy("file_name").agg(*count_exprs), batch_id
            )

    process_available_batches(
        run,
        catalog.stream_table(spark, data_dir, "satisfaction_csv", files_per_batch),
        load_batch,
    )
    totals_df = (
        file_counts_sink.read()
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    ratio = try_divide("n_positive", "n_loaded") + BALANCING_MARGIN
    return totals_df.withColumn("balancing_ratio", ratio)
