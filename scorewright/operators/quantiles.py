"""Mergeable quantile sketches with a guaranteed rank error bound.

A sketch summarizes its rows as equally weighted quantiles. The fraction of rows below any value is
accurate to within ``1 / (2 * POINTS_PER_SKETCH) + 1 / ACCURACY``, which is 0.0007.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    floor,
    percentile_approx,
    spark_partition_id,
)

from scorewright.functions.numeric import constant_array

POINTS_PER_SKETCH = 1000
ACCURACY = 5000

# A group that spans many input partitions is sketched in several shards, so that no single task
# has to merge all of its partial sketches. The error bound holds for any union of shards.
PARTITIONS_PER_SHARD = 128
MAX_SHARDS = 128


def build_quantile_sketches(
    rows: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Sketch a column, returning ``n_rows``, ``highest`` and ``quantiles`` per group and shard."""
    probabilities = constant_array(
        (np.arange(POINTS_PER_SKETCH) + 0.5) / POINTS_PER_SKETCH
    )
    shard = floor(spark_partition_id() / PARTITIONS_PER_SHARD) % MAX_SHARDS
    return (
        rows.withColumn("shard", shard)
        .groupBy(*by, "shard")
        .agg(
            count("*").alias("n_rows"),
            F.max(value_col).alias("highest"),
            percentile_approx(value_col, probabilities, ACCURACY).alias("quantiles"),
        )
        .drop("shard")
    )


def explode_sketches(sketches: DataFrame, value_col: str) -> DataFrame:
    """Return one row per quantile, with integer ``weight`` in ``1 / POINTS_PER_SKETCH`` units."""
    points = sketches.withColumn(value_col, explode("quantiles"))
    return points.withColumnRenamed("n_rows", "weight").drop("quantiles")
