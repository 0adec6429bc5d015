"""Filtering and quarantining of rows that a reader did not mark as valid.

Rejected row counts are always logged by reason. If the run has an output directory, the rejected
rows are also written to its ``set_aside`` table.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from scorewright.frames import cached, observe_metrics
from scorewright.functions.vectors import required_num_features, with_num_features
from scorewright.run import Run
from scorewright.sources import STATUSES, VALID


def filter_valid(rows: DataFrame) -> DataFrame:
    """Return the rows whose status is ``VALID``."""
    return rows.where(col("status") == VALID)


def rejected_lines(parsed: DataFrame, ignored_statuses: Sequence[str]) -> DataFrame:
    """Return invalid lines with their location and reason, excluding ``ignored_statuses``."""
    rejected = parsed.where(~col("status").isin(VALID, *ignored_statuses))
    return rejected.selectExpr(
        "line_id", "file_name", "line_no", "status as reason", "line"
    )


def drop_parsed_text(rows: DataFrame) -> DataFrame:
    """Null out the raw ``line`` text of valid rows; it is only needed for rejected rows."""
    if "line" not in rows.columns:
        return rows
    return rows.withColumn("line", when(col("status") != VALID, col("line")))


def set_aside(run: Run, rows: DataFrame) -> DataFrame:
    """Record the rejected rows and return the valid ones.

    Counting runs a separate aggregation, so the input should be cheap to rescan.
    """
    _record_rejected_rows(run, rows, _count_by_status(rows))
    return filter_valid(rows)


@contextmanager
def valid_for_one_pass(run: Run, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the valid rows to a block that reads them once, counting rejected rows in that pass.

    Nothing is cached, so writing rejected rows to the output directory requires a second scan.
    """
    with counted_in_passing(run, rows) as observed:
        yield filter_valid(observed)


@contextmanager
def counted_in_passing(run: Run, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield all rows, observe status counts on the first pass, and record rejected rows on exit."""
    count_exprs = [
        expr(f"count_if(status = '{status}')").alias(status) for status in STATUSES
    ]
    observed, get_counts = observe_metrics(rows, *count_exprs)
    yield observed
    _record_rejected_rows(run, rows, get_counts())


@contextmanager
def valid_cached(run: Run, rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the parsed rows, record the rejected ones and yield the valid ones for repeated reads.

    If the reader did not set the number of features, it is inferred from the valid rows' max index.
    """
    with cached(drop_parsed_text(rows)) as parsed:
        status_stats = (
            parsed.groupBy("status")
            .agg(F.count("*"), required_num_features())
            .collect()
        )
        _record_rejected_rows(
            run, parsed, {status: count for status, count, _ in status_stats}
        )
        valid = filter_valid(parsed)
        widths = {status: width for status, _, width in status_stats}
        has_width = "width" in rows.schema["features"].metadata
        yield valid if has_width else with_num_features(valid, widths.get(VALID, 0))


def _count_by_status(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy("status").count().collect())


def _record_rejected_rows(run: Run, rows: DataFrame, counts: Mapping[str, int]) -> None:
    rejections = {
        status: n for status, n in sorted(counts.items()) if n and status != VALID
    }
    log = run.log.warning if rejections else run.log.info
    log(
        "kept %d rows, set aside %d: %s",
        counts.get(VALID, 0),
        sum(rejections.values()),
        rejections,
    )
    if run.output_dir is not None:
        run.save(
            "set_aside",
            rows.where(col("status") != VALID if rejections else lit(False)),
        )
