"""Find similarity edges among sets that share an anchor, pruning unnecessary comparisons.

Only members on the probe side (the ``seeks`` column) are compared with all other members, in tiles
of bounded size. The result is exact as long as every required edge has an endpoint on the probe
side. Members that match the anchor are already connected through it, so the probe side initially
consists of the remaining members.

A large probe side can be pruned further. A shingle unique to one set cannot be in any intersection,
which bounds the size of the sets it can match (the ``reach`` column). A set whose bound is below
its own size can only match a smaller set for which that is not the case, so those smaller sets can
probe instead. This leaves very few probes among independently edited copies of a text, or among
pages generated from the same template.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scorewright.llm.shingle_sets import ShingleSets, are_similar, spanning_edges
from scorewright.llm.tables import count_unshared, materialize
from scorewright.operators.lookup import lookup_join, salted_join

# Target number of shingles on each side of a tile. Every set counts as at least MIN_SET_WEIGHT.
BLOCK_SHINGLES = 2**17
MIN_SET_WEIGHT = 2**8


def find_neighbourhood_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Return similarity edges between the members of each ``anchor``.

    If ``every_link`` is true, return all edges; otherwise, return enough to preserve connectivity.
    Each member has a ``node``, ``set_key``, ``size`` and ``is_attached``, which is true if it
    matches its anchor. ``sets`` holds the ``shingles`` for each ``set_key``.
    """
    is_probe = lit(every_link) | ~col("is_attached")
    members = members.select(
        "anchor", "node", "set_key", "size", is_probe.alias("seeks")
    )
    hot_anchors = materialize(
        _count_blocks(members).where("n_seeking > 1").select("anchor"), "crowded"
    )
    other_members, hot_members = (
        lookup_join(members, hot_anchors, ["anchor"], col("set_key"), how)
        for how in ("left_anti", "left_semi")
    )
    optimized = _minimize_probe_side(
        _with_max_match_size(hot_members, sets, threshold)
    ).select(members.columns)
    return _compare_tiles(
        materialize(other_members.union(optimized), "seekers"),
        sets,
        threshold,
        every_link,
    )


def _set_weight() -> Column:
    return greatest("size", lit(MIN_SET_WEIGHT))


def _count_blocks(members: DataFrame) -> DataFrame:
    """Count the probe blocks, non-probe blocks and members for each anchor."""

    def n_blocks(condition: Column) -> Column:
        return ceil(F.sum(_set_weight() * condition.cast("int")) / BLOCK_SHINGLES)

    return members.groupBy("anchor").agg(
        n_blocks(col("seeks")).alias("n_seeking"),
        n_blocks(~col("seeks")).alias("n_waiting"),
        count("*").alias("n_members"),
    )


def _with_max_match_size(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``reach``, an upper bound on the size of the member sets that each member can match."""
    member_sets = sets.join(
        members.select("set_key").distinct(), "set_key", "left_semi"
    )
    shingles = member_sets.select("set_key", explode("shingles").alias("shingle"))
    with_counts = members.join(
        count_unshared(shingles, "shingle", "set_key"), "set_key", "left"
    )
    num, denom = threshold.as_integer_ratio()
    max_match_size = expr(
        f"(size - coalesce(n_unshared, 0)) * {num + denom} div {num} - size"
    )
    return materialize(with_counts.withColumn("reach", max_match_size), "reaches")


def _minimize_probe_side(members: DataFrame) -> DataFrame:
    """Probe with sets up to a size cutoff instead of larger sets that can only match those sets.

    Any cutoff gives exact results. For each anchor, choose the one that reduces the probe side's
    weight the most, using cumulative savings by size.
    """
    can_swap = col("seeks") == (col("reach") < col("size"))
    cutoff = least("size", "reach")
    saving = F.sum(when(col("seeks"), _set_weight()).otherwise(-_set_weight())).alias(
        "saving"
    )
    cutoffs = (
        members.where(can_swap).groupBy("anchor", cutoff.alias("level")).agg(saving)
    )
    cumulative_saving = F.sum("saving").over(
        Window.partitionBy("anchor").orderBy("level")
    )
    candidates = cutoffs.withColumn("total", cumulative_saving).where("total > 0")
    best = candidates.groupBy("anchor").agg(
        F.max(struct("total", "level")).alias("best")
    )
    with_cutoff = lookup_join(
        members, materialize(best, "levels"), ["anchor"], col("set_key"), "left"
    )
    should_swap = coalesce(can_swap & (cutoff <= col("best.level")), lit(False))
    return with_cutoff.withColumn("seeks", col("seeks") != should_swap)


def _compare_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Compare each anchor's probe sets with all of its members.

    Probe sets are hashed into the lowest-numbered blocks. A tile is a pair of blocks, the first of
    which is a probe block.
    """
    is_probe = col("seeks")
    n_probe_blocks = col("n_seeking")
    n_other_blocks = col("n_waiting")
    node_hash = xxhash64("node")
    block = when(is_probe, pmod(node_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(node_hash, n_other_blocks)
    )
    n_tiles = when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks)
    block_counts = _count_blocks(members).where("n_seeking > 0 and n_members > 1")
    tiles = (
        salted_join(members, block_counts, ["anchor"], node_hash)
        .join(sets.select("set_key", "shingles"), "set_key")
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {"first": least("block", "other"), "second": greatest("block", "other")}
        )
        .select("anchor", "first", "second", "block", "node", "shingles")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        block_ids = tile["block"].to_numpy()
        shingle_lists = tile["shingles"].combine_chunks()
        sides = [
            np.flatnonzero(block_ids == tile[name][0].as_py())
            for name in ("first", "second")
        ]
        left_sets, right_sets = (
            ShingleSets.of_lists(shingle_lists.take(rows)) for rows in sides
        )
        is_similar = are_similar(left_sets, right_sets, threshold)
        left, right = (
            rows[indices] for rows, indices in zip(sides, np.nonzero(is_similar))
        )
        left, right = left[left != right], right[left != right]
        if not every_link:
            left, right = spanning_edges(left, right)
        return pa.table(
            {"left": tile["node"].take(left), "right": tile["node"].take(right)}
        )

    node_type = dict(members.dtypes)["node"]
    return tiles.groupBy("anchor", "first", "second").applyInArrow(
        find_tile_edges, f"left {node_type}, right {node_type}"
    )
