"""Compact sparse features to their active indices, so that unused indices add no overhead.

Features are reindexed from 0 for training, and only the output arrays are expanded to full width.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode

from scorewright.frames import cached
from scorewright.functions.vectors import get_num_features, with_num_features
from scorewright.operators.moments import MAX_MODEL_WIDTH, require_width_within_limit
from scorewright.operators.screening import valid_cached
from scorewright.run import Run

# A Spark row must stay well under 2 GB, which limits the length of a dense output array.
MAX_ARRAY_LENGTH = 2**27
VALUES_PER_TASK = 2**22


@dataclass(frozen=True)
class ActiveFeatures:
    """The sorted feature ``indices`` present in a dataset, out of ``width`` features in total."""

    indices: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: DataFrame, at_least: int = 0) -> ActiveFeatures:
        """Find the active indices in one pass, always including the first ``at_least`` indices."""
        width = require_width_within_limit(get_num_features(rows), MAX_ARRAY_LENGTH)
        indices_df = rows.select(explode("features.indices")).distinct()
        active_indices = indices_df.limit(MAX_MODEL_WIDTH + 1).toArrow()[0].to_numpy()
        require_width_within_limit(len(active_indices), MAX_MODEL_WIDTH)
        return cls(np.union1d(active_indices, np.arange(min(at_least, width))), width)

    def narrowed(self, rows: DataFrame) -> DataFrame:
        """Reindex the features to a contiguous range starting at 0."""
        indices = self.indices

        @arrow_udf("array<int>")
        def reindex(arrays: pa.Array) -> pa.Array:
            compact_indices = np.searchsorted(indices, arrays.values.to_numpy()).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(arrays.offsets, compact_indices)

        features = col("features").withField("indices", reindex("features.indices"))
        return with_num_features(rows.withColumn("features", features), len(indices))

    def widened(self, result_df: DataFrame, column: str) -> DataFrame:
        """Expand a small result's arrays on the executors, filling unused indices with 0."""
        indices, width = self.indices, self.width

        @arrow_udf("array<double>")
        def expand(arrays: pa.Array) -> pa.Array:
            expanded = np.zeros((len(arrays), width))
            expanded[:, indices] = (
                arrays.flatten().to_numpy().reshape(len(arrays), len(indices))
            )
            offsets = np.arange(len(arrays) + 1, dtype=np.int32) * width
            return pa.ListArray.from_arrays(offsets, expanded.ravel())

        n_partitions = 1 + result_df.count() * width // VALUES_PER_TASK
        partitioned_df = result_df.repartitionByRange(
            n_partitions, result_df.columns[0]
        )
        return partitioned_df.sortWithinPartitions(result_df.columns[0]).withColumn(
            column, expand(column)
        )


@contextmanager
def features_in_use(
    run: Run, rows: DataFrame, at_least: int = 0
) -> Iterator[tuple[DataFrame, ActiveFeatures]]:
    """Yield the valid rows, compacted and cached until exit, along with their active features."""
    with valid_cached(run, rows) as valid_df:
        active_features = ActiveFeatures.of(valid_df, at_least)
        with cached(
            active_features.narrowed(valid_df.select("label", "features"))
        ) as compact_df:
            yield compact_df, active_features
