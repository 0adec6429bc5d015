"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table
to maintain. Adding shards moves only the rows needed to populate the new ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from scorewright.frames import get_shuffle_parallelism, unique_column_name
from scorewright.functions.vectors import quoted

HASH_RANGES_PER_TASK = 32


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the shard of each unsigned 64-bit key in about ``ln(n_shards)`` steps."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        targets = (shards[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. All null keys map to the same shard."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(
    df: DataFrame, n_shards: int, key_col: str = "doc_id", id_col: str | None = None
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with equal keys share a shard. Slots are ordered by a hash of ``id_col``, or of all non-map
    columns if it is not given. The result is a deterministic pseudorandom order that spreads out
    the rows of a hot key. Duplicate rows, duplicate ids and null ids get consecutive slots.

    To avoid sorting a whole shard in one task, the hash space is split into ranges. Rows are
    numbered within their range and offset by the row count of the preceding ranges. The number of
    ranges depends on the shard count and cluster parallelism, not on the table size.
    """
    hash_cols = (
        [id_col]
        if id_col
        else [name for name, dtype in df.dtypes if "map<" not in dtype]
    )
    shard_col, range_col, slot_col, offset_col = (
        unique_column_name(name, df)
        for name in ("_shard", "_stretch", "_slot", "_first")
    )
    n_bits = max(
        1, HASH_RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession) // n_shards
    ).bit_length()
    sort_key = xxhash64(lit("slot"), *map(quoted, hash_cols))
    sharded = df.withColumns(
        {
            shard_col: shard_for_key(key_col, n_shards),
            range_col: shiftright(sort_key, 64 - n_bits),
        }
    )

    running_count = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(range_col)
    )
    counts = sharded.groupBy(shard_col, range_col).count()
    offsets = counts.select(
        shard_col, range_col, (running_count - col("count")).alias(offset_col)
    )
    range_window = Window.partitionBy(shard_col, range_col).orderBy(sort_key)
    numbered = sharded.withColumn(slot_col, row_number().over(range_window) - 1)
    return (
        numbered.join(broadcast(offsets), [shard_col, range_col], "left")
        .withColumns({"shard": col(shard_col), "slot": col(offset_col) + col(slot_col)})
        .drop(shard_col, range_col, slot_col, offset_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write rows to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard")


def find_moved_rows(
    df: DataFrame, n_before: int, n_after: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move on resharding, with their ``from_shard`` and ``to_shard``."""
    shards = {
        "from_shard": shard_for_key(key_col, n_before),
        "to_shard": shard_for_key(key_col, n_after),
    }
    return df.withColumns(shards).where("from_shard != to_shard")
