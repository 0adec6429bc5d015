"""Inspecting, labelling, weighting and splitting the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from scorewright.functions.vectors import quoted
from scorewright.operators import balancing, splitting
from scorewright.operators.profiling import profile_features
from scorewright.operators.screening import set_aside, valid_for_one_pass
from scorewright.run import PREVIEW_ROWS, Run
from scorewright.settings import HOLDOUT_TRAIN_PERCENT, TUNING_TRAIN_PERCENT
from scorewright.sources import catalog
from scorewright.sources.feature_tables import (
    labelled_rows,
    feature_names_between,
    feature_names_except,
    assemble_features,
    with_label,
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first labelled customers by id, with all columns."""
    df = _read_satisfaction(spark, data_dir)
    tiebreaker = expr(f"struct({', '.join(map(quoted, df.columns))})")
    return df.orderBy("id", tiebreaker).limit(PREVIEW_ROWS)


def label_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``label`` column by casting the target to double, as classifiers expect."""
    return with_label(_read_satisfaction(spark, data_dir)).select(
        "id", "target", "label"
    )


def features_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns by excluding the id and target, regardless of position."""
    df = _read_satisfaction(spark, data_dir)
    return df.selectExpr(*map(quoted, feature_names_except(df, "id", "target")))


def features_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns by position: after the id and before the target and label."""
    df = with_label(_read_satisfaction(spark, data_dir))
    feature_cols = feature_names_between(df, n_leading=1, n_trailing=2, target="target")
    return df.selectExpr(*map(quoted, feature_cols))


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the negative class (satisfied customers)."""
    return _read_satisfaction(spark, data_dir).where(col("target") == 0)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-class row counts in a single pass."""
    return _read_satisfaction(spark, data_dir).agg(
        count("*").alias("n_rows"),
        count_if(col("target") == 0).alias("n_negative"),
        count_if(col("target") == 1).alias("n_positive"),
    )


def feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features for null, non-finite and negative values, and flag constant features."""
    df = _read_satisfaction(spark, data_dir)
    return profile_features(
        assemble_features(df, feature_names_except(df, "id", "target"))
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble each valid customer row into a label and a feature array in column order."""
    run = Run(spark, "feature_vectors", output_dir)
    df = _read_satisfaction(spark, data_dir)
    labelled_df = labelled_rows(
        assemble_features(df, feature_names_except(df, "id", "target"), dense=True)
    )
    return set_aside(run, labelled_df).select("id", "label", "features")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label, largest class first, including invalid and null labels."""
    return balancing.label_distribution(with_label(_read_satisfaction(spark, data_dir)))


def balancing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minority class balancing ratio from rows whose target is 0 or 1."""
    return balancing.class_balance_summary(
        _read_satisfaction(spark, data_dir), "target"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled row: the balancing ratio for negatives, ``1 - ratio`` for positives."""
    target = col("target")
    labelled_df = (
        _read_satisfaction(spark, data_dir)
        .select("id", "target")
        .where(target.isin(0, 1))
    )
    weights = balancing.balancing_weights(
        *balancing.class_counts(labelled_df, "target")
    )
    return labelled_df.withColumn(
        "weight", balancing.require_non_negative(weights).of(target)
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the customers 70/30 by a hash of their id, and return each row's subset.

    Writes ``subsets`` with all input columns, partitioned into ``train`` and ``test``.
    """
    run = Run(spark, "train_test_split", output_dir)
    subset = splitting.subset("id", TUNING_TRAIN_PERCENT)
    split_df = _read_satisfaction(spark, data_dir).withColumn("subset", subset)
    return run.save("subsets", split_df, partition_by=["subset"]).select(
        "id", "target", "subset"
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to one of three validation folds using a separate hash of its id."""
    df = _read_satisfaction(spark, data_dir)
    train_df = df.where(splitting.is_training("id", TUNING_TRAIN_PERCENT))
    return train_df.select("id", "target", splitting.fold("id").alias("fold"))


def sparse_random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the sparse lines about 60/40 by a hash of the line id, as they have no customer id.

    Writes ``subsets`` with the feature vectors, partitioned into ``train`` and ``test``.
    """
    run = Run(spark, "sparse_random_split", output_dir)
    subset = splitting.subset("line_id", HOLDOUT_TRAIN_PERCENT).alias("subset")
    with valid_for_one_pass(run, catalog.usage_lines(spark, data_dir)) as valid_df:
        split_df = valid_df.select("line_id", "label", "features", subset)
        return run.save("subsets", split_df, partition_by=["subset"]).drop("features")


def _read_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.read_table(spark, data_dir, "satisfaction")
