"""Staging of parsed rows, materialized once for MLlib and for results that are read later."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, unwrap_udt, when
from pyspark.sql.types import StructField, StructType

from scorewright.frames import observe_metrics
from scorewright.functions.vectors import get_num_features
from scorewright.operators.balancing import require_both_classes
from scorewright.operators.moments import MAX_MODEL_WIDTH, require_width_within_limit
from scorewright.operators.screening import set_aside, filter_valid
from scorewright.operators.splitting import TEST
from scorewright.run import Run
from scorewright.sources import VALID


def stage_vectors(run: Run, df: DataFrame) -> DataFrame:
    """Write ``df`` to the run's ``vectors`` table and read it back with an MLlib ``vector`` column.

    MLlib serializes its input's lineage with every task of every iteration and recomputes it on
    executor loss; writing a table truncates that lineage. Features are written in MLlib's sparse
    vector layout, so reading them as vectors needs no conversion. The output is partitioned by
    ``part``, so samples drawn from the training files do not depend on the held-out rows.

    If the input still has a ``status`` column, invalid rows are recorded and filtered out.
    """
    # MLlib rejects vectors of size 0.
    size = max(1, require_width_within_limit(get_num_features(df), MAX_MODEL_WIDTH))
    vector_struct = expr(
        f"struct(0y as type, {size} as size, features.indices, features.values)"
    )
    table = df.withColumn("vector", vector_struct).drop("features")
    staged = run.save(
        "vectors", table, partition_by=["part"] if "part" in table.columns else []
    )

    vector_field = StructField(
        "vector", VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
    )
    schema = StructType([*table.schema.fields[:-1], vector_field])
    features = unwrap_udt("vector").alias(
        "features", metadata=df.schema["features"].metadata
    )
    vectors = (
        run.spark.read.schema(schema).parquet(run.path("vectors")).select("*", features)
    )
    if "status" not in df.columns:
        return vectors
    set_aside(run, staged)
    return filter_valid(vectors)


def stage_for_training(run: Run, df: DataFrame) -> DataFrame:
    """Run :func:`stage_vectors` and fail unless the training rows contain both classes."""
    label = col("label")
    if "part" in df.columns:
        label = when(col("part") != TEST, label)
    if "status" in df.columns:
        label = when(col("status") == VALID, label)
    observed, get_class_counts = observe_metrics(
        df,
        count_if(label == 0).alias("n_negative"),
        count_if(label == 1).alias("n_positive"),
    )
    vectors = stage_vectors(run, observed)
    require_both_classes(**get_class_counts())
    return vectors
