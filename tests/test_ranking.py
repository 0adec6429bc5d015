"""Test exact and approximate ROC metrics on tied, tightly clustered and skewed scores."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from scorewright.operators import quantiles, ranking, sketched_roc
from scorewright.plans import evaluation
from tests import brute_force


@pytest.fixture(scope="module")
def scores():
    """Generate synthetic scores per run; the first run holds more than a third of the rows."""
    rng = np.random.default_rng(3)
    run_specs = [
        (30_000, lambda x: x),
        (8_000, lambda x: np.round(x, 1)),
        (8_000, lambda x: 1 - x**40),
        (8_000, lambda x: 0.5 + x * 1e-12),
        (8_000, lambda x: x**300),
        (3_000, lambda x: 0 * x),
        (7, lambda x: x),
    ]
    runs = []
    for run_id, (size, transform) in enumerate(run_specs):
        label = (np.arange(size) % (3 if size < 10 else 17) == 0).astype(np.int32)
        probability = transform(rng.beta(2 + 2 * label, 3))
        runs.append(
            pd.DataFrame({"run_id": run_id, "probability": probability, "label": label})
        )
    return pd.concat(runs, ignore_index=True).assign(
        raw_score=lambda df: -df.probability
    )


@pytest.fixture(scope="module")
def data_dir(spark, scores, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scores")
    score_log_df = spark.createDataFrame(pa.table(scores)).repartitionByRange(
        6, "probability"
    )
    score_log_df.write.parquet(str(output_dir / "score_log.parquet"))
    return str(output_dir)


def expected_aucs(scores, score_col, tolerance):
    return [
        (
            run_id,
            (run_df.label == 1).sum(),
            (run_df.label == 0).sum(),
            approx(
                brute_force.auc(run_df[score_col], run_df.label.values), abs=tolerance
            ),
        )
        for run_id, run_df in scores.groupby("run_id")
    ]


def test_auc_counts_ties_as_half_and_is_none_without_both_classes(spark):
    df = spark.createDataFrame(
        [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "x double, label int"
    )
    signed_zero = col("x") * 0.0 * (col("label") - 0.5)
    assert ranking.compute_aucs(df, [col("x"), -col("x"), signed_zero]) == [
        0.875,
        0.125,
        0.5,
    ]
    assert ranking.compute_aucs(df.where("label = 1"), [col("x")]) == [None]
    assert ranking.compute_aucs(df.where("label = 2"), [col("x")]) == [None]


def test_exact_auc_matches_reference(spark, scores, data_dir):
    aucs = evaluation.auc_by_run(spark, data_dir).sort("run_id").collect()
    assert aucs == expected_aucs(scores, "raw_score", 1e-12)


@pytest.mark.parametrize("partitions_per_shard", [1, 128])
def test_approx_auc_within_error_bound(
    spark, scores, data_dir, monkeypatch, partitions_per_shard
):
    monkeypatch.setattr(quantiles, "PARTITIONS_PER_SHARD", partitions_per_shard)
    aucs = evaluation.auc_approx(spark, data_dir).sort("run_id").collect()
    assert aucs == expected_aucs(scores, "probability", 0.0014)


@pytest.mark.parametrize(
    ("folder", "is_large"),
    [
        ("data_dir", False),
        ("data_dir", True),
        ("odd_dir", False),
        ("unusable_dir", False),
    ],
)
def test_downsampled_roc_is_subset_of_full_curve_within_error_bound(
    spark, request, monkeypatch, folder, is_large
):
    if is_large:
        monkeypatch.setattr(quantiles, "PARTITIONS_PER_SHARD", 1)
        monkeypatch.setattr(sketched_roc, "MAX_BROADCAST_GROUPS", 0)
    data_dir = request.getfixturevalue(folder)
    curves = (
        evaluation.roc_curve(spark, data_dir)
        .dropna()
        .drop("point_no")
        .toArrow()
        .to_pandas()
    )
    downsampled = evaluation.roc_curve_thinned(spark, data_dir).toPandas()

    assert len(downsampled.drop_duplicates().merge(curves)) == len(downsampled)
    for run_id, curve in curves.groupby("run_id"):
        sampled_points = downsampled[downsampled.run_id == run_id]
        assert len(sampled_points) <= 1000
        assert {curve.threshold.min(), curve.threshold.max()} <= set(
            sampled_points.threshold
        )
        min_distances = np.full(len(curve), np.inf)
        for fpr, tpr in zip(sampled_points.fpr, sampled_points.tpr):
            distances = np.maximum(
                np.abs(curve.fpr.values - fpr), np.abs(curve.tpr.values - tpr)
            )
            min_distances = np.minimum(min_distances, distances)
        assert min_distances.max() < 0.005


def test_thresholds_include_max_score_when_its_shard_has_no_cut_point(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "PARTITIONS_PER_SHARD", 1)
    small_df = spark.range(2501, numPartitions=1).selectExpr(
        "if(id = 0, .999d, .3d) as score", "0"
    )
    large_df = spark.range(10**6, numPartitions=1).selectExpr(
        "id % 997 / 1200d", "int(id % 9 / 8)"
    )
    scores_df = (
        small_df.union(large_df).toDF("score", "label").withColumn("run_id", lit(1))
    )
    sketches_df = sketched_roc.sketch_scores_by_class(scores_df, ["run_id"])
    (row,) = sketched_roc.plotting_thresholds(sketches_df, ["run_id"], 20).collect()
    assert row.thresholds[-1] == 0.999
