"""Idempotent Parquet sinks that let Spark safely replay a micro-batch after a crash."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from scorewright import filesystem
from scorewright.frames import cached
from scorewright.run import Run

N_RETAINED_SNAPSHOTS = 3
RUNS_PER_LEVEL = 4


def process_available_batches(
    run: Run,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data available since the run's checkpoint with ``on_batch``, then stop.

    If no batch has ever been committed, an empty batch initializes the outputs. The first real
    batch overwrites it.
    """
    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(mode)
        .option("checkpointLocation", run.path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not filesystem.list_dir(run.spark, run.path("checkpoint/commits")):
        on_batch(run.spark.createDataFrame([], stream_df.schema), 0)


def create_batch_run(run: Run, batch_id: int) -> Run:
    """Create a batch-scoped run so that batches do not overwrite each other's quarantined rows."""
    output_dir = run.output_dir and run.path(f"batches/{batch_id}")
    return Run(run.spark, f"{run.name}.batch{batch_id}", output_dir)


class BatchPartitionedTable:
    """An append-only table partitioned by batch id. A replayed batch overwrites its own partition."""

    def __init__(self, run: Run, name: str):
        self._spark = run.spark
        self._path = run.path(name)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's partition and return a DataFrame that reads from it."""
        return filesystem.write_table(
            rows, filesystem.join(self._path, f"batch={batch_id}")
        )

    def write_unseen(self, rows: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Write one row per ``key``, skipping keys already written by earlier batches."""
        rows = rows.dropDuplicates([key])
        if batch_id:
            existing_df = self._spark.read.schema(rows.schema).parquet(self._path)
            rows = rows.join(
                existing_df.where(col("batch") < batch_id), key, "left_anti"
            )
        return self.write(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self._spark.read.parquet(self._path).drop("batch")


class SnapshotStore:
    """Full per-batch snapshots of a model or summary, with the last few retained in a ring buffer."""

    def __init__(self, run: Run, name: str):
        self._spark = run.spark
        self._slots = [
            run.path(f"{name}/slot={slot}") for slot in range(N_RETAINED_SNAPSHOTS)
        ]

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's snapshot, add a commit marker, and return the stored snapshot."""
        slot_path = self._slots[batch_id % N_RETAINED_SNAPSHOTS]
        snapshot_df = filesystem.write_table(rows, slot_path)
        filesystem.write_bytes(
            self._spark, filesystem.join(slot_path, f"_BATCH_{batch_id}"), b""
        )
        return snapshot_df

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the previous batch's snapshot, or ``None`` for the first batch."""
        slot_path = self._slots[(batch_id - 1) % N_RETAINED_SNAPSHOTS]
        return self._spark.read.parquet(slot_path) if batch_id else None

    def latest(self) -> DataFrame:
        """Return the latest committed snapshot."""
        paths_by_batch_id = {
            int(name.removeprefix("_BATCH_")): slot_path
            for slot_path in self._slots
            for name in filesystem.list_dir(self._spark, slot_path)
            if name.startswith("_BATCH_")
        }
        return self._spark.read.parquet(paths_by_batch_id[max(paths_by_batch_id)])


class UpsertTable:
    """A merge-on-read table holding the latest row per ``key``, ordered by the ``newest_by`` columns.

    Uses LSM-style tiered compaction. Each batch writes only its own rows, as a level-0 run. When a
    level is full, its runs are compacted into one run at the next level and their directories are
    reused. Each row is therefore rewritten once per level, and reads merge only a few runs. Stale
    runs do not affect the result.
    """

    def __init__(self, run: Run, name: str, key: str, newest_by: Sequence[str]):
        self._spark = run.spark
        self._path = run.path(name)
        self._key, self._newest_by = key, newest_by

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table, compacting any levels that become full."""
        level, position = 0, batch_id
        while True:
            position, slot = divmod(position, RUNS_PER_LEVEL)
            filesystem.write_table(self._newest(rows), self._folders(level)[slot])
            if slot < RUNS_PER_LEVEL - 1:
                return
            rows = self._spark.read.parquet(*self._folders(level))
            level = level + 1

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        levels = range(len(filesystem.list_dir(self._spark, self._path)))
        paths = (path for level in levels for path in self._folders(level))
        committed_paths = [
            path for path in paths if filesystem.is_write_complete(self._spark, path)
        ]
        return self._newest(self._spark.read.parquet(*committed_paths))

    def _folders(self, level: int) -> list[str]:
        slots = range(RUNS_PER_LEVEL)
        return [
            filesystem.join(self._path, f"level={level}", f"slot={slot}")
            for slot in slots
        ]

    def _newest(self, rows: DataFrame) -> DataFrame:
        # Use an aggregate instead of a window so that hot keys are reduced before the shuffle.
        latest_row = max_by(struct(*rows.columns), struct(*self._newest_by))
        return rows.groupBy(self._key).agg(latest_row.alias("row")).select("row.*")


class DailyPartitionedTable:
    """A table partitioned by ``day``, with one row per ``key`` in each partition.

    Each batch rewrites only the partitions it affects, staging them first. If the job crashes
    during the partition overwrite, the replayed batch reuses the staged data and retries only
    the overwrite.
    """

    def __init__(self, run: Run, name: str, key: str, day: str):
        self._run = run
        self._path = run.path(name)
        self._staging_name = f"{name}_staging"
        self._key, self._day = key, day

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table, matching on key and day."""
        staging_dir = self._run.path(self._staging_name)
        staged_batch_dir = filesystem.join(staging_dir, f"batch={batch_id}")
        with cached(rows):
            affected_days = [
                day for (day,) in rows.select(self._day).distinct().collect()
            ]
            if not (
                self._exists(staged_batch_dir)
                and filesystem.is_write_complete(self._run.spark, staging_dir)
            ):
                existing_df = self.read(rows.schema).where(
                    col(self._day).isin(affected_days)
                )
                merged_df = rows.unionByName(
                    existing_df.join(rows, [self._key, self._day], "left_anti")
                )
                output_df = merged_df.withColumn("batch", lit(batch_id)).hint(
                    "rebalance", self._day
                )
                self._run.save(
                    self._staging_name, output_df, partition_by=["batch", self._day]
                )
        if affected_days:
            staged_df = self._run.spark.read.schema(rows.schema).parquet(
                staged_batch_dir
            )
            writer = staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._path, partitionBy=self._day)

    def read(self, schema: StructType) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        if not self._exists(self._path):
            return self._run.spark.createDataFrame([], schema)
        return (
            self._run.spark.read.schema(schema).parquet(self._path).select(schema.names)
        )

    def _exists(self, path: str) -> bool:
        return filesystem.exists(self._run.spark, path)
