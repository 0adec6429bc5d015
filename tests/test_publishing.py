"""Test permutation importance, stored-model scoring and Bayes fits against reference values."""

import math
import threading
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from scorewright import Run
from scorewright.models import importance
from scorewright.operators import ranking
from scorewright.plans import diagnosis, scoring, training
from tests import brute_force, made_up


def sum_leaf_values(nodes, x):
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_no"]][node["node_no"]] = node

    def predict(tree, node_no):
        node = tree[node_no]
        if node["feature_no"] is None:
            return np.full(len(x), node["leaf_value"])
        goes_left = x[:, node["feature_no"] - 1] <= node["threshold"]
        return np.where(
            goes_left, predict(tree, 2 * node_no), predict(tree, 2 * node_no + 1)
        )

    return sum(predict(tree, 1) for tree in trees.values())


def test_permutation_importance_matches_numpy_reference(spark, small_dir):
    sample = brute_force.csv_customers(small_dir)
    sort_keys = sample._replace(ids=sample.line_ids).bucket("shuffle", 2**32)
    _, _, x, y = sample.where(np.argsort(sort_keys))
    rows = diagnosis.permutation_importance(spark, small_dir).collect()
    actual = {row[:2]: row[2:] for row in rows}

    for model in pq.read_table(f"{small_dir}/tree_models.parquet").to_pylist():
        baseline_auc = brute_force.auc(sum_leaf_values(model["nodes"], x).round(9), y)
        for index in range(x.shape[1]):
            x_permuted = np.where(
                np.arange(x.shape[1]) == index, np.roll(x, -1, axis=0), x
            )
            auc = brute_force.auc(
                sum_leaf_values(model["nodes"], x_permuted).round(9), y
            )
            expected = approx((baseline_auc, auc, baseline_auc - auc), abs=1e-12)
            assert actual.pop((model["model_id"], index + 1)) == expected
    assert not actual


def test_permutation_importance_limits_scores_per_task(spark, small_dir, monkeypatch):
    expected = sorted(diagnosis.permutation_importance(spark, small_dir).collect())
    score_dfs = []
    task_sizes = []
    original_auc = ranking.area_under_roc
    original_save = Run.save

    def spy_area_under_roc(scores, by):
        score_dfs.append(scores)
        return original_auc(scores, by)

    def spy_save(run, name, table):
        for df in score_dfs:
            task_sizes.extend(
                n for _, n in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_save(run, name, table)

    monkeypatch.setattr(ranking, "area_under_roc", spy_area_under_roc)
    monkeypatch.setattr(Run, "save", spy_save)
    monkeypatch.setattr(importance, "SCORES_PER_TASK", 10_000)
    monkeypatch.setattr(importance, "ROWS_PER_TASK", 40)
    assert (
        sorted(diagnosis.permutation_importance(spark, small_dir).collect()) == expected
    )
    assert max(task_sizes) < 15_000 < sum(task_sizes) / 4


def test_stored_model_scores_match_hand_computed_values(spark, tmp_path):
    snapshot = (1, 1, None, made_up.START_TIME, 4, 1, 9, 100.0, 5.0, 1e6 + 1.4)
    tables = made_up.edge_case_tables() | {
        "customer_feed": made_up.customer_feed([snapshot])
    }
    data_dir = made_up.write_tables(tmp_path, tables)

    linear_rows = scoring.batch_score_linear(spark, data_dir).sort("model_id").collect()
    assert [row.raw_score for row in linear_rows] == approx(
        [-0.5 + 2 + 1 + 1, -1 + 1.4 - 0.4 + 0.3]
    )
    tree_rows = scoring.batch_score_trees(spark, data_dir).sort("model_id").collect()
    boosted_prob = 1 / (1 + math.exp(-2 * (0.75 + 0.875 - 1.25)))
    assert [row.probability for row in tree_rows] == approx(
        [0.75, (0.75 + 0.875) / 2, boosted_prob, 0.5]
    )


def test_bayes_parameters_match_hand_computed_values(spark, tmp_path):
    rows = [(key, key, 0, 0, 0.0, 0.0, 0.0, int(key == 3)) for key in (1, 2, 3)]
    lines = made_up.line_table(["0 1:3", "0 1:1 2:2", "1 2:1"])
    tables = {"satisfaction": made_up.satisfaction(rows), "sparse_lines": lines}
    data_dir = made_up.write_tables(tmp_path, tables)

    gaussian = (
        training.gaussian_bayes_fit(spark, data_dir).where("feature = 'f001'").collect()
    )
    assert gaussian[0][3:] == approx((math.log(2 / 3), -0.5, 0.25))
    assert gaussian[1][3:] == approx((math.log(1 / 3), 1.0, 1e-9 * 2 / 3))
    multinomial = sorted(training.multinomial_bayes_fit(spark, data_dir).collect())
    assert [math.exp(row.log_likelihood) for row in multinomial] == approx(
        [5 / 8, 3 / 8, 1 / 3, 2 / 3]
    )
