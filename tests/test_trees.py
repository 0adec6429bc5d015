"""Validate tree node tables by applying their split rules to the training data."""

from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from scorewright.plans import training
from tests import brute_force


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_nodes_by_tree(nodes_df):
    trees = defaultdict(list)
    for node in nodes_df.collect():
        trees[node.tree_no].append(node)
    assert sorted(trees) == list(range(10))
    assert all(node.node_no < 64 for tree in trees.values() for node in tree)
    return [trees[tree_no] for tree_no in range(10)]


def test_decision_tree_node_counts_match_split_rules(spark, data_dir):
    _, _, x, y = brute_force.customers(data_dir)
    nodes = training.decision_tree_nodes(spark, data_dir).collect()
    node_masks = brute_force.node_row_masks(nodes, x)

    def compute_split_gain(node_no):
        mask = node_masks[node_no]
        return brute_force.best_split_gain(
            1.0 * node_masks[2 * node_no][mask, None], y[mask]
        )

    for node in nodes:
        labels = y[node_masks[node.node_no]]
        assert node[3:] == (len(labels), labels.sum(), labels.mean() > 0.5)
        assert node.node_no < 64
        assert node.feature is None or compute_split_gain(node.node_no) > 1e-12
    assert compute_split_gain(1) >= 0.9 * brute_force.best_split_gain(x, y)


def test_forest_trees_are_trained_on_different_bootstrap_samples(spark, data_dir):
    _, _, x, y = brute_force.customers(data_dir)
    trees = group_nodes_by_tree(training.random_forest_nodes(spark, data_dir))
    scores = np.zeros(len(y))
    for nodes in trees:
        node_masks = brute_force.node_row_masks(nodes, x)
        counts = {
            node.node_no: np.array([node.n_drawn, node.n_positive]) for node in nodes
        }
        assert abs(counts[1][0] - len(y)) <= 5 * np.sqrt(len(y))
        for node in nodes:
            if node.feature is None:
                scores[node_masks[node.node_no]] += node.n_positive / node.n_drawn
            else:
                child_totals = counts[2 * node.node_no] + counts[2 * node.node_no + 1]
                assert list(child_totals) == list(counts[node.node_no])
    assert len({nodes[0][2:] for nodes in trees}) > 5
    assert brute_force.auc(scores, y) > 0.7


def test_each_boosted_tree_fits_pseudo_residuals_of_previous_trees(spark, data_dir):
    _, _, x, y = brute_force.customers(data_dir)
    signed_labels = 2 * y - 1
    margins = np.zeros(len(y))
    for tree_no, nodes in enumerate(
        group_nodes_by_tree(training.boosted_trees_nodes(spark, data_dir))
    ):
        residuals = (
            4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
            if tree_no
            else signed_labels
        )
        node_masks = brute_force.node_row_masks(nodes, x)
        for node in nodes:
            mask = node_masks[node.node_no]
            assert (node.tree_weight, node.n_rows) == (
                0.1 if tree_no else 1.0,
                mask.sum(),
            )
            if node.feature is None:
                assert node.leaf_value == approx(residuals[mask].mean(), abs=1e-9)
                margins[mask] += node.tree_weight * node.leaf_value
            else:
                assert node.leaf_value is None


def test_forest_is_independent_of_input_partitioning(spark, medium_dir, tmp_path):
    df = spark.read.parquet(f"{medium_dir}/satisfaction.parquet")
    df.repartition(7).write.parquet(f"{tmp_path}/satisfaction.parquet")
    single_file_df, multi_file_df = (
        training.random_forest_nodes(spark, path)
        for path in (medium_dir, str(tmp_path))
    )
    assert single_file_df.collect() == multi_file_df.collect()
