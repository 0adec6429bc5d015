"""DataFrame and Spark session utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block; lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set in the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def spread_over(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Plan a block's scans and shuffles with at least ``n_tasks``; AQE coalesces small shuffles."""
    n_partitions = str(max(n_tasks, get_shuffle_parallelism(spark)))
    with (
        unless_set(spark, "spark.sql.files.minPartitionNum", n_partitions),
        unless_set(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            n_partitions,
        ),
    ):
        yield


def run_concurrently[Key, Result](
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]], max_workers: int
) -> dict[Key, Result]:
    """Run independent jobs on up to ``max_workers`` threads to make use of idle cores."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inherit_properties(job)) for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a getter for its metrics, to call after a full scan."""
    observation = Observation()

    def get_metrics() -> dict:
        try:
            return observation.get
        except Py4JJavaError:
            # If the query produced no rows, AQE has pruned the stage along with its observation.
            return df.agg(*aggregates).first().asDict()

    return df.observe(observation, *aggregates), get_metrics


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients or metrics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so that Catalyst does not inline it into downstream filters and lambdas.

    Predicate pushdown copies a projected expression into the filter. For a parsed line, that would
    repeat the parsing for every reference to one of its fields.
    """
    return explode(array(value))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
