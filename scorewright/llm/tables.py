"""Intermediate table and column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from scorewright import filesystem
from scorewright.frames import unless_set, unique_column_name
from scorewright.functions.text import INT_MAX

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str, compact: bool = True) -> DataFrame:
    """Write a working table under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat its computation nor depend on the executors that made it, so
    Spark may release its shuffle files at once. A ``compact`` table gets as many files as its input
    calls for, not one per shuffle partition.
    """
    if compact:
        df = df.coalesce(_target_file_count(df))
    scratch_dir = filesystem.create_scratch_dir(df.sparkSession, name)
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return filesystem.write_table(df, filesystem.join(scratch_dir, "rows"))


def row_key(id_col: str, *content_cols: Column | str) -> Column:
    """Build a join key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    return F.struct(
        col(id_col).isNull().alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(*content_cols).alias("content"),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name("record", df)
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def count_unshared(rows: DataFrame, value: str, owner: str) -> DataFrame:
    """Count the values unique to each ``owner`` as ``n_unshared``, omitting owners with none."""
    owner_bounds = rows.groupBy(value).agg(
        F.min(owner).alias("first"), F.max(owner).alias("last")
    )
    exclusive_owners = owner_bounds.where("first = last").select(
        col("first").alias(owner)
    )
    return exclusive_owners.groupBy(owner).agg(count("*").alias("n_unshared"))


def _target_file_count(df: DataFrame) -> int:
    """Return a file count of two per split of the largest input, and at least one per core."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    n_bytes = max(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return min(
        max(spark.sparkContext.defaultParallelism, 2 * n_bytes // split_bytes), INT_MAX
    )
