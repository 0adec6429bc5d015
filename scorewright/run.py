"""Output directory and logging for a single job run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorewright import filesystem

PREVIEW_ROWS = 20


class Run:
    """Execution context that holds a job run's output directory and logger.

    If ``output_dir`` is set, tables persist there and are overwritten on rerun; a directory with
    unrelated content is rejected. Otherwise they are written to a new scratch directory under
    ``spark.checkpoint.dir`` that exists for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, name: str, output_dir: str | None = None):
        self.spark = spark
        self.name = name
        self.output_dir = output_dir
        self.log = logging.getLogger(f"scorewright.{name}")

    @cached_property
    def folder(self) -> str:
        """The root directory for this run's tables."""
        if self.output_dir is None:
            return filesystem.create_scratch_dir(self.spark, self.name)
        return filesystem.claim_output_dir(self.spark, self.output_dir, self.name)

    def path(self, name: str) -> str:
        """Return the path of a table or model in this run's directory."""
        return filesystem.join(self.folder, name)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame and read it back, so downstream steps do not recompute it."""
        return filesystem.write_table(df, self.path(name), partition_by)

    def preview(self, title: str, df: DataFrame, n_rows: int = PREVIEW_ROWS) -> None:
        """Log the first rows of a DataFrame without truncating values."""
        rows = [df.columns, *df.take(n_rows)]
        self.log.info(
            "%s:\n%s", title, "\n".join(" | ".join(map(str, row)) for row in rows)
        )
