"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, the number of iterations is logarithmic in the component size, and
high-degree nodes are salted like any other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from scorewright.llm.tables import materialize
from scorewright.operators.lookup import salted_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges between ``left`` and ``right``.

    A component's id is its smallest node, which has no row of its own in the result.
    """
    oriented_edges = input_edges.where("left != right").select(
        greatest("left", "right").alias("node"),
        least("left", "right").alias("neighbour"),
    )
    edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(edges), "links")
        edges = materialize(_large_star(edges), "links")
    return edges.withColumnRenamed("neighbour", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["node"], F.hash("neighbour"))
    source_node = when(col("neighbour") == col("smallest"), col("node"))
    return joined.select(
        source_node.otherwise(col("neighbour")).alias("node"),
        col("smallest").alias("neighbour"),
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = salted_join(edges, next_hops, ["neighbour"], F.hash("node"), "left")
    return joined.select(
        "node", coalesce("smallest", "neighbour").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    nodes = edges.select(
        posexplode(array("neighbour", "node")).alias("is_larger", "end")
    )
    degrees = nodes.groupBy("end").agg(
        F.max("is_larger").alias("is_leaf"), count("*").alias("n")
    )
    return not degrees.where("is_leaf = 1 and n > 1").count()
