"""Lookups and joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from scorewright.frames import get_shuffle_parallelism, unique_column_name
from scorewright.functions.numeric import constant_array

MAX_INLINED_VALUES = 2**18
MAX_BROADCAST_ROWS = 2**18

# Hot keys are split into salt buckets, sized so that this many equal an average task's workload.
SPLITS_PER_TASK = 4


def lookup_slot_values(
    rows: DataFrame, key: str, slots: Column, lookup_df: DataFrame, n_slots: int
) -> DataFrame:
    """For each double column of ``lookup_df``, add an array of its values at each row's ``slots``.

    ``lookup_df`` has at most one row per ``slot`` from 0 to ``n_slots - 1``; missing slots default
    to 0. A small table is inlined to avoid a shuffle. A large one is joined, which requires
    ``key`` to uniquely identify a row.
    """
    names = [name for name in lookup_df.columns if name != "slot"]
    if n_slots * len(names) <= MAX_INLINED_VALUES:
        return _lookup_inline(rows, slots, lookup_df, names, n_slots)
    return _lookup_via_join(rows, key, slots, lookup_df, names)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow, materialized table: a broadcast join if it is small, else a salted join."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, salt, how, keys)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table, salting hot keys with the integer column ``salt``.

    Each hot key gets salt buckets in proportion to its row count, and its rows in ``lookup_df`` are
    replicated once per bucket. Other keys are neither split nor replicated. Counting takes a pass
    over ``rows``, or over ``keys`` if given, which should be a cheaper table with the same keys.
    """
    salt_col = unique_column_name("salt", rows, lookup_df)
    n_salts_col = unique_column_name("n_salts", rows, lookup_df)
    hot_keys_df = broadcast(
        find_hot_keys(rows if keys is None else keys, on, n_salts_col)
    )
    n_buckets = coalesce(n_salts_col, lit(1))
    salted_df = rows.withColumn(salt_col, salt).join(hot_keys_df, list(on), "left")
    salted_df = salted_df.withColumn(salt_col, pmod(salt_col, n_buckets))
    replicated_df = lookup_df.join(hot_keys_df, list(on), "left")
    replicated_df = replicated_df.withColumn(
        salt_col, explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop(n_salts_col)
        .join(replicated_df.drop(n_salts_col), [*on, salt_col], how)
        .drop(salt_col)
    )


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], name: str = "n_salts"
) -> DataFrame:
    """Return the keys with too many rows for one salt bucket, and how many buckets each needs.

    The result is bounded by the total bucket count, so it scales with the cluster, not the data.
    """
    n_buckets = SPLITS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)
    counts_df = rows.groupBy(*on).agg(count("*").alias(name))
    total_rows = rows.agg(count("*")).scalar()
    return counts_df.withColumn(name, ceil(col(name) / total_rows * n_buckets)).where(
        col(name) > 1
    )


def _lookup_inline(
    rows: DataFrame, slots: Column, lookup_df: DataFrame, names: list[str], n_slots: int
) -> DataFrame:
    arrow_table = lookup_df.toArrow()

    def build_lookup_expr(name: str) -> Column:
        values = np.zeros(n_slots)
        values[arrow_table["slot"].to_numpy()] = arrow_table[name].to_numpy()
        array_literal = constant_array(values)
        return transform(slots, lambda slot: array_literal[slot])

    return rows.withColumns({name: build_lookup_expr(name) for name in names})


def _lookup_via_join(
    rows: DataFrame, key: str, slots: Column, lookup_df: DataFrame, names: list[str]
) -> DataFrame:
    exploded_df = rows.select(key, posexplode(slots).alias("at", "slot"))
    values_df = (
        salted_join(exploded_df, lookup_df, ["slot"], salt=F.hash(key), how="left")
        .fillna(0.0, names)
        .groupBy(key)
        .agg(sort_array(collect_list(struct("at", *names))).alias("found"))
    )
    value_exprs = {
        name: coalesce(col("found")[name], constant_array([])) for name in names
    }
    return rows.join(values_df, key, "left").withColumns(value_exprs).drop("found")
