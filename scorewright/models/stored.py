"""Validate models stored as table rows in Spark and convert them to column expressions.

Model parameters are embedded in the scoring expression as array literals. Scoring is therefore one
projection over the feature table, with no join and no Python worker. Only
:func:`sparse_ensemble_raw_scores` leaves the JVM, to traverse many trees over batches of sparse
rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    arrow_udf,
    col,
    desc,
    exists,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from scorewright.errors import UnusableDataError
from scorewright.frames import create_small_dataframe
from scorewright.functions.numeric import (
    all_finite,
    array_sum,
    constant_array,
    predicted_class,
    sigmoid,
)
from scorewright.functions.vectors import centred_dot
from scorewright.operators.blocks import Block
from scorewright.operators.moments import safe_reciprocal
from scorewright.operators.ranking import compute_aucs
from scorewright.run import Run
from scorewright.sources.feature_tables import has_finite_features

TREE_FAMILIES = ("tree", "forest", "boosted")

# Maximum number of models per pass, and maximum total number of their nodes or parameters.
# These limit the size of the literals sent to each task.
MODELS_PER_PASS = 32
ELEMENTS_PER_PASS = 2**16


class Scorer(NamedTuple):
    """A model's raw score expression over ``features`` and its conversion to a probability."""

    model_id: int
    raw_score: Column
    to_probability: Callable[[Column], Column]


class _Ensemble(NamedTuple):
    """A model's trees, flattened into parallel arrays with one element per node.

    Leaves point to themselves, so all trees can be traversed for the same number of steps.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    n_steps: int


def validate_linear_models(models_df: DataFrame, width: int) -> DataFrame:
    """Add a ``defect`` column with each logistic model's validation error, or null if valid."""
    error = when(~all_finite(array("intercept")), "intercept is not finite")
    for col_name in ("centers", "spreads", "weights"):
        is_valid = all_finite(col_name) & (F.size(col_name) == width)
        error = error.when(~is_valid, f"{col_name} are not {width} finite values")
    return models_df.withColumn("defect", error)


def validate_tree_models(models_df: DataFrame, width: int) -> DataFrame:
    """Add a ``defect`` column with each tree or ensemble's validation error, or null if valid."""

    def build_node_key(node: Column, node_no: Column) -> Column:
        return array(node.tree_no, node_no).cast("array<bigint>")

    def get_required_keys(node: Column) -> Column:
        root = build_node_key(node, lit(1))
        left = 2 * node.node_no.cast("bigint")
        root_and_children = array(
            root, build_node_key(node, left), build_node_key(node, left + 1)
        )
        return when(node.feature_no.isNull(), array(root)).otherwise(root_and_children)

    def get_node_value(node: Column) -> Column:
        return when(node.feature_no.isNull(), node.leaf_value).otherwise(node.threshold)

    node_keys = transform("nodes", lambda node: build_node_key(node, node.node_no))
    missing_keys = array_except(
        flatten(transform("nodes", get_required_keys)), node_keys
    )
    has_null_key = exists(
        "nodes", lambda node: node.tree_no.isNull() | node.node_no.isNull()
    )
    is_out_of_range = exists("nodes", lambda node: ~node.feature_no.between(1, width))
    error = (
        when(~col("family").isin(*TREE_FAMILIES), "unknown family")
        .when(F.size("nodes") == 0, "no nodes")
        .when(has_null_key, "a node has no tree or node number")
        .when(F.size(array_distinct(node_keys)) < F.size("nodes"), "a node is repeated")
        .when(F.size(missing_keys) > 0, "a root or child is missing")
        .when(is_out_of_range, f"a feature number is not between 1 and {width}")
        .when(
            ~all_finite(transform("nodes", get_node_value)),
            "a threshold or leaf is not finite",
        )
    )
    return models_df.withColumn("defect", error)


def sound_models(run: Run, validated_df: DataFrame) -> DataFrame:
    """Return the models that passed validation, logging a warning for each one that failed."""
    invalid_df = validated_df.where(isnotnull("defect")).select("model_id", "defect")
    for model in invalid_df.toLocalIterator():
        run.log.warning("skipped model %d: %s", model.model_id, model.defect)
    return validated_df.where(isnull("defect")).drop("defect")


def batch_models(models_df: DataFrame) -> Iterator[list[Row]]:
    """Yield batches of models within the per-pass limits. An oversized model gets its own batch."""
    batch, n_elements = [], 0
    for model in models_df.toLocalIterator():
        size = sum(len(field) for field in model if isinstance(field, list))
        if batch and (
            len(batch) == MODELS_PER_PASS or n_elements + size > ELEMENTS_PER_PASS
        ):
            yield batch
            batch, n_elements = [], 0
        batch.append(model)
        n_elements += size
    if batch:
        yield batch


def linear_scorer(model: Row) -> Scorer:
    """Build a sparse-feature scorer from a valid logistic model, ignoring zero-spread features."""
    coefficients = np.array(model.weights) * safe_reciprocal(np.array(model.spreads))
    raw_score = centred_dot(np.array(model.centers), coefficients) + model.intercept
    return Scorer(model.model_id, raw_score, sigmoid)


def tree_scorer(model: Row) -> Scorer:
    """Build a dense-feature scorer that sums the predicted leaf values of a valid ensemble."""
    ensemble = _build_ensemble(model)
    left = constant_array(ensemble.left, "int")
    right = constant_array(ensemble.right, "int")
    feature = constant_array(ensemble.feature, "int")
    threshold = constant_array(ensemble.threshold)
    leaf_value = constant_array(ensemble.leaf_value)
    roots = ensemble.roots
    steps = constant_array(range(ensemble.n_steps), "int")

    def descend(node_idx: Column, _: Column) -> Column:
        goes_left = col("features")[feature[node_idx]] <= threshold[node_idx]
        return when(goes_left, left[node_idx]).otherwise(right[node_idx])

    def to_probability(raw_score: Column) -> Column:
        return (
            sigmoid(2.0 * raw_score)
            if model.family == "boosted"
            else raw_score / len(roots)
        )

    tree_scores = transform(
        constant_array(roots, "int"),
        lambda root: leaf_value[aggregate(steps, root, descend)],
    )
    return Scorer(model.model_id, array_sum(tree_scores), to_probability)


def sparse_ensemble_raw_scores(models: Sequence[Row], width: int) -> Column:
    """Return an array column with each valid ensemble's raw score on sparse features.

    Scores match :func:`tree_scorer`. This uses an Arrow UDF because densifying a row and traversing
    the trees in SQL takes hundreds of interpreted lambda calls.
    """
    ensembles = [_build_ensemble(model) for model in models]

    def score_block(ensemble: _Ensemble, block: Block) -> np.ndarray:
        used_features, column_by_node = np.unique(ensemble.feature, return_inverse=True)
        values = block.dense(used_features)
        row_idx = np.arange(block.n_rows)
        total = np.zeros(block.n_rows)
        for root in ensemble.roots:
            node_idx = np.full(block.n_rows, root)
            for _ in range(ensemble.n_steps):
                goes_left = (
                    values[row_idx, column_by_node[node_idx]]
                    <= ensemble.threshold[node_idx]
                )
                node_idx = np.where(
                    goes_left, ensemble.left[node_idx], ensemble.right[node_idx]
                )
            total += ensemble.leaf_value[node_idx]
        return total

    @arrow_udf("array<double>")
    def raw_scores(indices: pa.Array, values: pa.Array) -> pa.Array:
        block = Block(pa.record_batch({"indices": indices, "values": values}), width)
        scores = np.column_stack(
            [score_block(ensemble, block) for ensemble in ensembles]
        )
        offsets = np.arange(block.n_rows + 1, dtype=np.int32) * len(ensembles)
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    return raw_scores("features.indices", "features.values")


def latest_linear_scorer(models_df: DataFrame, width: int) -> Scorer:
    """Return a scorer for the valid logistic model with the highest ``model_id``."""
    valid_models_df = validate_linear_models(models_df, width).where(isnull("defect"))
    latest_model = valid_models_df.orderBy(desc("model_id")).first()
    if latest_model is None:
        raise UnusableDataError(f"no stored linear model is sound for {width} features")
    return linear_scorer(latest_model)


def score_in_model_batches(
    rows: DataFrame,
    keys: Sequence[str],
    valid_models_df: DataFrame,
    make_scorer: Callable[[Row], Scorer],
) -> Iterator[DataFrame]:
    """Score each distinct row with every valid model, yielding one DataFrame per model batch.

    Rows with equal ``keys`` must be exact duplicates. They are deduplicated after scoring, so only
    scores are shuffled, not features. A row with a non-finite feature gets null scores.
    """
    for batch in batch_models(valid_models_df):
        scorers = [make_scorer(model) for model in batch]
        raw_scores = when(
            has_finite_features(rows), array(*(s.raw_score for s in scorers))
        )
        deduplicated_df = rows.select(*keys, raw_scores.alias("raw_scores")).distinct()
        score_structs = [
            struct(
                lit(scorer.model_id).cast("bigint").alias("model_id"),
                col("raw_scores")[i].alias("raw_score"),
                scorer.to_probability(col("raw_scores")[i]).alias("probability"),
            )
            for i, scorer in enumerate(scorers)
        ]
        scored_df = deduplicated_df.select(*keys, inline(array(*score_structs)))
        yield scored_df.withColumn("prediction", predicted_class(col("probability")))


def with_model_auc(
    valid_models_df: DataFrame, rows: DataFrame, make_scorer: Callable[[Row], Scorer]
) -> DataFrame:
    """Add each model's ``auc`` on the labelled rows, scoring one batch of models at a time."""
    auc_records = []
    for batch in batch_models(valid_models_df):
        aucs = compute_aucs(rows, [make_scorer(model).raw_score for model in batch])
        auc_records += [(model.model_id, auc) for model, auc in zip(batch, aucs)]
    auc_df = create_small_dataframe(
        rows.sparkSession, auc_records, "model_id bigint, auc double"
    )
    return valid_models_df.join(auc_df, "model_id")


def _build_ensemble(model: Row) -> _Ensemble:
    nodes = sorted(model.nodes, key=lambda node: (node.tree_no, node.node_no))
    index_by_key = {(node.tree_no, node.node_no): i for i, node in enumerate(nodes)}

    def get_child_indices(side: int) -> np.ndarray:
        child_nos = (
            2 * node.node_no + side if node.feature_no else node.node_no
            for node in nodes
        )
        return np.array(
            [
                index_by_key[node.tree_no, child_no]
                for node, child_no in zip(nodes, child_nos)
            ]
        )

    return _Ensemble(
        roots=np.flatnonzero([node.node_no == 1 for node in nodes]),
        left=get_child_indices(0),
        right=get_child_indices(1),
        feature=np.array([(node.feature_no or 1) - 1 for node in nodes]),
        threshold=np.array(
            [node.threshold if node.feature_no else 0.0 for node in nodes]
        ),
        leaf_value=np.array(
            [0.0 if node.feature_no else node.leaf_value for node in nodes]
        ),
        n_steps=max(node.node_no for node in nodes).bit_length() - 1,
    )
