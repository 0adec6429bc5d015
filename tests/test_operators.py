"""Test core operators, including code paths normally reached only by large inputs."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from pytest import approx

from scorewright import UnusableDataError
from scorewright.functions.vectors import centred_dot, to_dense_array
from scorewright.models.multinomial_bayes import count_totals
from scorewright.operators import blocks, lookup, moments, reduction
from scorewright.operators.balancing import balancing_weights, require_non_negative
from scorewright.operators.screening import filter_valid
from scorewright.operators.splitting import FOLDS, with_folds
from scorewright.plans import (
    preparation,
    scoring,
    scoring_sql,
    selection,
    selection_sql,
)
from scorewright.sources import catalog
from scorewright.sources.feature_tables import assemble_features
from tests import brute_force
from tests.comparison import assert_matches_sql


def test_balancing_weights():
    assert balancing_weights(n_negative=96, n_positive=4) == approx((0.07, 0.93))
    with pytest.raises(UnusableDataError, match="negative"):
        require_non_negative(balancing_weights(n_negative=2, n_positive=98))


def test_moments_and_covariance_merged_across_folds_match_numpy(spark, odd_dir):
    train, _ = brute_force.customers(odd_dir).split(70)
    x = train.x[train.y == 1]
    df = with_folds(
        filter_valid(catalog.customers(spark, odd_dir)), "id", 70
    ).repartition(11)
    moment_stats = moments.compute_grouped_moments(df).over(FOLDS, label=1)
    covariance_stats = moments.compute_grouped_covariance(df).over(FOLDS, label=1)

    for stats in (moment_stats, covariance_stats):
        assert stats.n_rows == len(x) and stats.mean == approx(x.mean(axis=0))
        assert stats.std == approx(brute_force.sample_std(x), abs=0, rel=1e-9)
    assert covariance_stats.covariance == approx(np.cov(x.T), abs=1e-8)


def test_aggregates_too_large_to_collect_use_tree_reduction(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 3)
    df = filter_valid(catalog.customers(spark, odd_dir)).repartition(20)
    sums = blocks.aggregate_blocks(
        df,
        lambda block: {
            "positives": block.transposed_times(block.labels),
            "rows": block.n_rows,
        },
        n_bytes=2**30,
    )
    _, _, x, y = brute_force.customers(odd_dir)
    assert sums == {"positives": approx(y @ x), "rows": len(y)}


def test_reduce_partitions_limits_merge_fan_in(spark):
    def merge(left, right):
        context = TaskContext.get()
        task_id = context and (context.stageId(), context.partitionId())
        return left[0] + right[0], [*left[1], *right[1], task_id]

    df = spark.range(1000, numPartitions=70)
    n_rows, merge_task_ids = reduction.reduce_partitions(
        df, lambda batches: (sum(map(len, batches)), []), 8, merge
    )
    assert n_rows == 1000 and len(merge_task_ids) == 69
    assert max(Counter(merge_task_ids).values()) + 1 == reduction.MERGE_FAN_IN


def test_salts_only_hot_keys_in_proportion_to_frequency(spark):
    df = spark.range(1600).selectExpr(
        "id", "if(id < 800, 0, if(id < 1200, 1, id)) as key"
    )
    lookup_df = spark.range(1400).selectExpr("id as key", "-id as salt")
    assert dict(lookup.find_hot_keys(df, ["key"]).collect()) == {0: 8, 1: 4}
    for how in ("inner", "left", "left_anti"):
        joined_df = lookup.salted_join(df, lookup_df, ["key"], col("id"), how)
        assert Counter(joined_df.collect()) == Counter(
            df.join(lookup_df, "key", how).collect()
        )


def test_hot_keys_can_be_counted_in_another_table(spark):
    df = spark.range(1600).selectExpr("id", "if(id < 800, 0, id) as key")
    lookup_df = spark.range(1400).toDF("key")
    for keys_df in (df.select("key"), lookup_df, lookup_df.limit(0)):
        joined_df = lookup.salted_join(df, lookup_df, ["key"], col("id"), keys=keys_df)
        assert Counter(joined_df.collect()) == Counter(
            df.join(lookup_df, "key").collect()
        )


def test_sparse_features_round_trip_to_dense_arrays(spark):
    rows = [(0.0, 0.0, 0.0), (1.0, 0.0, 2.0), (0.0, 3.0, 0.0)]
    sparse_df = assemble_features(
        spark.createDataFrame(rows, ["a", "b", "c"]), ["a", "b", "c"]
    )
    assert [
        tuple(dense) for (dense,) in sparse_df.select(to_dense_array(3)).collect()
    ] == rows


def test_sparse_scores_are_numerically_stable_with_large_offsets(spark):
    df = spark.createDataFrame([(1e15 + 1, 0.0), (0.0, 3.0)], "far double, near double")
    score_col = centred_dot(
        centres=np.array([1e15, 1.0]), weights=np.array([0.3, 0.01])
    )
    scores = assemble_features(df, df.columns).select(score_col).collect()
    assert [row[0] for row in scores] == approx([0.29, -3e14], rel=1e-12)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (scoring.multinomial_bayes_holdout, scoring_sql.MULTINOMIAL_BAYES_HOLDOUT),
        (selection.cross_validate_bayes, selection_sql.CROSS_VALIDATE_BAYES),
    ],
    ids=["holdout", "cross_validation"],
)
def test_models_too_wide_to_inline_fall_back_to_join(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(lookup, "MAX_INLINED_VALUES", 0)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_multinomial_bayes_rejects_negative_values(spark, odd_dir):
    with pytest.raises(Exception, match="not negative"):
        count_totals(filter_valid(catalog.usage_lines(spark, odd_dir))).collect()


def test_train_test_split_writes_disjoint_subsets_with_all_columns(
    spark, odd_dir, tmp_path
):
    preparation.train_test_split(spark, odd_dir, str(tmp_path))
    source_df = catalog.read_table(spark, odd_dir, "satisfaction")
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/subsets/subset={n}") for n in ("train", "test")
    )

    assert train_df.count() + test_df.count() == source_df.count()
    assert source_df.exceptAll(train_df.unionByName(test_df)).isEmpty()
    assert train_df.select("id").intersect(test_df.select("id")).isEmpty()


def test_fold_assignment_is_independent_of_partitioning_and_other_rows(spark):
    def get_folds(df):
        return dict(with_folds(df, "id", 70).where(col("id") < 200).collect())

    assert get_folds(spark.range(200, numPartitions=1)) == get_folds(
        spark.range(900).repartition(7)
    )
