"""Decision trees, random forests and gradient-boosted trees, trained with MLlib.

The decision tree and the random forest are trained as regressors on the 0/1 label. Its variance is
half its Gini impurity, so the splits are the same. MLlib's classifiers prune sibling leaves that
predict the same class, which on imbalanced data is nearly all of them and destroys the ranking.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, xxhash64

from scorewright.frames import cached, run_concurrently
from scorewright.functions.numeric import sigmoid
from scorewright.models.logistic import MIN_TASKS, ROWS_PER_TASK
from scorewright.run import Run

N_TREES = 10
BOOSTING_STEP_SIZE = 0.1

TREE_PARAMS = {
    "featuresCol": "vector",
    "maxDepth": 5,
    "maxBins": 32,
    "seed": 42,
    # Gains below this are floating-point noise from uninformative splits.
    "minInfoGain": 1e-14,
}

type TreeModel = DecisionTreeRegressionModel | RandomForestRegressionModel | GBTClassificationModel


class Node(NamedTuple):
    """A tree node. Node ``n`` routes rows at or below its threshold to ``2n``, else to ``2n + 1``.

    ``n_rows`` is the number of training rows, or bootstrap samples, that reach the node, and
    ``total`` is the sum of their target values. Leaves have no feature or threshold.
    """

    tree_no: int
    node_no: int
    feature: str | None
    threshold: float | None
    n_rows: int
    total: float

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no children."""
        return self.threshold is None


def repartition_deterministically(vectors: DataFrame) -> DataFrame:
    """Repartition and sort the training rows by a hash of their contents.

    MLlib samples per partition. After this shuffle a model no longer depends on the input file
    layout, the number of cores or task retries.
    """
    id_col = "line_id" if "line_id" in vectors.columns else "id"
    row_hash = xxhash64(id_col, "label", "features.indices", "features.values")
    n_partitions = max(MIN_TASKS, vectors.count() // ROWS_PER_TASK)
    partitioned_df = vectors.withColumn("place", row_hash).repartition(
        n_partitions, "place"
    )
    return partitioned_df.sortWithinPartitions("place").drop("place")


def fit_tree(vectors: DataFrame, **settings) -> DecisionTreeRegressionModel:
    """Fit a Gini decision tree whose leaves predict their fraction of positive rows."""
    return DecisionTreeRegressor(**TREE_PARAMS | {"leafCol": "leaf"} | settings).fit(
        vectors
    )


def fit_forest(vectors: DataFrame, **settings) -> RandomForestRegressionModel:
    """Fit a random forest of bootstrapped Gini trees, sampling sqrt(n) features per node."""
    defaults = {"numTrees": N_TREES, "featureSubsetStrategy": "sqrt"}
    return RandomForestRegressor(**TREE_PARAMS | defaults | settings).fit(vectors)


def fit_boosted(vectors: DataFrame, **settings) -> GBTClassificationModel:
    """Fit gradient-boosted trees with logistic loss."""
    defaults = {"maxIter": N_TREES, "stepSize": BOOSTING_STEP_SIZE}
    return GBTClassifier(**TREE_PARAMS | defaults | settings).fit(vectors)


TRAINERS_BY_FAMILY = {"tree": fit_tree, "forest": fit_forest, "boosted": fit_boosted}


def fit_all_families(
    vectors: DataFrame, parallelism: int = len(TRAINERS_BY_FAMILY)
) -> dict[str, TreeModel]:
    """Fit one model per family, ``parallelism`` at a time, repartitioning the input only once."""
    with cached(
        repartition_deterministically(vectors).select("label", "vector")
    ) as train_df:
        train_df.count()
        jobs = {
            name: partial(trainer, train_df)
            for name, trainer in TRAINERS_BY_FAMILY.items()
        }
        return run_concurrently(vectors.sparkSession, jobs, parallelism)


def with_probability(model: TreeModel, vectors: DataFrame) -> DataFrame:
    """Add the class 1 ``probability``, plus ``leaf`` for a single tree or ``raw_score`` for GBT."""
    scored_df = model.transform(vectors)
    if not isinstance(model, GBTClassificationModel):
        return scored_df.withColumnRenamed("prediction", "probability")
    scored_df = scored_df.select(
        *vectors.columns, vector_to_array("rawPrediction")[1].alias("raw_score")
    )
    return scored_df.withColumn("probability", sigmoid(2.0 * col("raw_score")))


def save_and_list_nodes(
    run: Run, model: TreeModel, feature_names: Sequence[str], model_dir: str = "model"
) -> list[Node]:
    """Save the model under the run's path and return its nodes depth-first, left to right.

    The saved model is the only public way to access node statistics in PySpark.
    """
    model.write().overwrite().save(run.path(model_dir))
    nodes_df = run.spark.read.parquet(run.path(f"{model_dir}/data"))
    if "treeID" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", lit(0))
    records = {(record.treeID, record.id): record for record in nodes_df.collect()}
    roots = sorted(key for key in records if key[1] == 0)
    return [
        node
        for root in roots
        for node in _traverse_subtree(records, records[root], 1, feature_names)
    ]


def _traverse_subtree(
    records: Mapping[tuple[int, int], Row],
    record: Row,
    node_no: int,
    feature_names: Sequence[str],
) -> Iterator[Node]:
    n_rows, total, _ = record.impurityStats
    if record.leftChild < 0:
        yield Node(record.treeID, node_no, None, None, round(n_rows), total)
        return
    feature, (threshold,) = (
        feature_names[record.split.featureIndex],
        record.split.leftCategoriesOrThreshold,
    )
    yield Node(record.treeID, node_no, feature, threshold, round(n_rows), total)
    yield from _traverse_subtree(
        records, records[record.treeID, record.leftChild], 2 * node_no, feature_names
    )
    yield from _traverse_subtree(
        records,
        records[record.treeID, record.rightChild],
        2 * node_no + 1,
        feature_names,
    )
