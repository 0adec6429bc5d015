"""Tree aggregation of a DataFrame into one model-sized value, such as a gradient or matrix product.

Each task summarizes its partition, and executors merge the summaries in a tree. No task receives
more than ``MERGE_FAN_IN`` summaries, regardless of the number of partitions.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

MERGE_FAN_IN = 8
MAX_COLLECTED_BYTES = 32 * 2**20

_SCHEMA = "origin int, payload binary"


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Any],
    summary_bytes: int,
    combine: Callable[[Any, Any], Any] = operator.add,
) -> Any:
    """Summarize all partitions in one pass and combine the results; return None if there are none.

    ``summarize`` may return None for an empty partition. Summaries consist of plain Python and
    NumPy values, and ``summary_bytes`` is the approximate size of one. Executors merge them until
    their count and total size are small enough to collect to the driver.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_summary(summarize(batches))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_summary(_merged(batches, combine))

    summaries = df.mapInArrow(summarize_partition, _SCHEMA)
    n_summaries = df.rdd.getNumPartitions()
    max_to_collect = max(
        1, min(MERGE_FAN_IN, MAX_COLLECTED_BYTES // max(summary_bytes, 1))
    )
    while n_summaries > max_to_collect:
        n_summaries = math.ceil(n_summaries / MERGE_FAN_IN)
        repartitioned = summaries.repartitionById(n_summaries, "origin")
        summaries = repartitioned.mapInArrow(merge_partition, _SCHEMA)
    return _merged(summaries.toArrow().to_batches(), combine)


def _serialize_summary(summary: Any) -> pa.RecordBatch:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    return pa.record_batch({"origin": partition_id, "payload": [pickle.dumps(summary)]})


def _merged(
    batches: Iterable[pa.RecordBatch], combine: Callable[[Any, Any], Any]
) -> Any:
    acc = None
    for batch in batches:
        for payload in batch["payload"]:
            summary = pickle.loads(payload.as_buffer())
            if summary is not None:
                acc = summary if acc is None else combine(acc, summary)
    return acc
