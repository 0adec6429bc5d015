"""Deduplication of rows that a stream delivers more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorewright.frames import unless_set

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column ``key``, no matter how late duplicates arrive.

    Streaming deduplication has no map-side step, so a row redelivered in bulk would overload one
    task. To limit this skew, duplicates within each Arrow batch are dropped before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates([key])


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, unless a state store provider is already set.

    State is kept off-heap because the keys tracked by :func:`deduplicate_stream` never expire.
    """
    return unless_set(spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
