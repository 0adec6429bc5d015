"""Permutation importance: score tree models with one feature at a time permuted across rows."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, desc, expr, lead, lit, md5

from scorewright.frames import get_shuffle_parallelism, create_small_dataframe
from scorewright.functions.vectors import get_num_features
from scorewright.operators.blocks import Block

# Sentinel feature number for the baseline scores, where no feature is permuted.
BASELINE_FEATURE_NO = 0
SCORE_DECIMALS = 9
HASH_RANGES_PER_TASK = 8

# Limit the rows per pairing task so that a single task can later score its output file, at
# hundreds of scores per row.
ROWS_PER_TASK = 2**15
SCORES_PER_TASK = 2**22


def with_next_features(rows: DataFrame, key: str) -> DataFrame:
    """Append ``next_features``: the next row's features in key-hash order, wrapping around.

    The hash space is split into ranges that are sorted independently. Each range gets a copy of
    the next range's first row, which requires collecting one hash per range.
    """
    n_tasks = max(
        get_shuffle_parallelism(rows.sparkSession),
        math.ceil(rows.count() / ROWS_PER_TASK),
    )
    n_ranges = HASH_RANGES_PER_TASK * n_tasks
    hashed_df = rows.withColumn(
        "place", md5(concat(lit("shuffle:"), col(key).cast("string")))
    )
    range_expr = f"shiftright(bigint(conv(left(place, 8), 16, 10)) * {n_ranges}, 32)"
    hashed_df = hashed_df.withColumn("stretch", expr(range_expr).cast("int"))
    range_starts = sorted(hashed_df.groupBy("stretch").agg(F.min("place")).collect())
    boundaries = [
        (min_hash, range_starts[i - 1][0])
        for i, (_, min_hash) in enumerate(range_starts)
    ]
    boundaries_df = broadcast(
        create_small_dataframe(
            rows.sparkSession, boundaries, "place string, stretch int"
        )
    )
    overlap_df = (
        hashed_df.drop("stretch")
        .join(boundaries_df, "place")
        .withColumn("is_own", lit(False))
    )

    window = Window.partitionBy("stretch").orderBy(desc("is_own"), "place")
    combined_df = hashed_df.withColumn("is_own", lit(True)).unionByName(overlap_df)
    partitioned_df = combined_df.repartitionById(n_tasks, "stretch")
    paired_df = partitioned_df.withColumn(
        "next_features", lead("features").over(window)
    )
    return paired_df.where("is_own").select(*rows.columns, "next_features")


def num_scoring_tasks(paired_df: DataFrame, models: Sequence[Row]) -> int:
    """Return the number of tasks needed, given one score per row, model and used feature."""
    scores_per_row = sum(
        len({None, *(node.feature_no for node in model.nodes)}) for model in models
    )
    return math.ceil(
        paired_df.count() / min(ROWS_PER_TASK, SCORES_PER_TASK / scores_per_row)
    )


def compute_permutation_scores(
    paired_df: DataFrame, models: Sequence[Row]
) -> DataFrame:
    """Compute each row's ``score`` per valid ``model_id`` and ``feature_no`` that the model uses.

    Only the trees that split on the permuted feature are re-evaluated.
    """
    n_features = get_num_features(paired_df)
    ensembles = {model.model_id: _group_nodes_by_tree(model.nodes) for model in models}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, next_features = (
                Block(pa.RecordBatch.from_struct_array(batch[name]), n_features).dense(
                    np.arange(n_features)
                )
                for name in ("features", "next_features")
            )
            for model_id, trees in ensembles.items():
                for feature_no, scores in _score_permutations(
                    trees, list(features.T.copy()), next_features.T
                ):
                    keys = (
                        np.full(len(features), model_id),
                        np.full(len(features), feature_no, np.int32),
                    )
                    columns = [*keys, batch["label"], np.round(scores, SCORE_DECIMALS)]
                    yield pa.record_batch(
                        columns, ["model_id", "feature_no", "label", "score"]
                    )

    return paired_df.select("label", "features", "next_features").mapInArrow(
        score_batches, "model_id bigint, feature_no int, label double, score double"
    )


def _group_nodes_by_tree(nodes: Sequence[Row]) -> list[dict[int, Row]]:
    by_tree = groupby(
        sorted(nodes, key=lambda node: node.tree_no), lambda node: node.tree_no
    )
    return [{node.node_no: node for node in tree_nodes} for _, tree_nodes in by_tree]


def _score_permutations(
    trees: list[dict[int, Row]], columns: list[np.ndarray], replacements: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    baselines = [_predict_leaf_values(tree, columns) for tree in trees]
    yield BASELINE_FEATURE_NO, sum(baselines)
    features_by_tree = [
        {node.feature_no for node in tree.values()} - {None} for tree in trees
    ]
    for feature_no in set().union(*features_by_tree):
        permuted = [
            *columns[: feature_no - 1],
            replacements[feature_no - 1],
            *columns[feature_no:],
        ]
        leaf_values = (
            (
                _predict_leaf_values(tree, permuted)
                if feature_no in tree_features
                else baseline
            )
            for tree, tree_features, baseline in zip(trees, features_by_tree, baselines)
        )
        yield feature_no, sum(leaf_values)


def _predict_leaf_values(tree: dict[int, Row], columns: list[np.ndarray]) -> np.ndarray:
    values = np.empty(len(columns[0]))
    stack = [(tree[1], np.arange(len(values)))]
    while stack:
        node, rows = stack.pop()
        if node.feature_no is None:
            values[rows] = node.leaf_value
        elif len(rows):
            goes_left = columns[node.feature_no - 1][rows] <= node.threshold
            stack.append((tree[2 * node.node_no], rows[goes_left]))
            stack.append((tree[2 * node.node_no + 1], rows[~goes_left]))
    return values
