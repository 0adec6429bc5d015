"""Block-wise matrix aggregation, for the few statistics that SQL aggregates handle poorly.

A covariance or Hessian matrix needs the product of every feature pair in every row, which is best
done by BLAS. Tasks receive sparse rows through Arrow and fold them into one model-sized summary per
partition, and Spark merges the summaries with a tree reduction.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorewright.functions.vectors import get_num_features
from scorewright.operators.reduction import reduce_partitions
from scorewright.operators.splitting import TRAIN

ROWS_PER_BLOCK = 2048

_TERMS_PER_CHUNK = 1024

type Summary = dict[Hashable, Any]


class Block:
    """A batch of consecutive rows, represented as a sparse matrix ``X``."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self._batch = batch
        self.width = width
        self.n_rows = batch.num_rows
        self.indices = batch["indices"].flatten().to_numpy().astype(np.intp)
        self.values = batch["values"].flatten().to_numpy()
        self.row_of = np.repeat(
            np.arange(self.n_rows), batch["indices"].value_lengths().to_numpy()
        )

    @property
    def labels(self) -> np.ndarray:
        """The label of each row."""
        return self._batch["label"].to_numpy()

    @property
    def parts(self) -> np.ndarray:
        """The data split (``part``) of each row."""
        return self._batch["part"].to_numpy()

    def where(self, mask: np.ndarray) -> Block:
        """Filter the block's rows by a boolean mask."""
        return self if mask.all() else Block(self._batch.filter(mask), self.width)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights`` for a vector or matrix with one row per feature."""
        result = np.zeros((self.n_rows, *weights.shape[1:]))
        return _scatter_sum(self.row_of, result, self.values, weights, self.indices)

    def transposed_times(
        self, weights: np.ndarray, onto: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute ``X.T @ weights`` (one weight row per block row), adding to ``onto`` if given."""
        result = np.zeros((self.width, *weights.shape[1:])) if onto is None else onto
        return _scatter_sum(self.indices, result, self.values, weights, self.row_of)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return ``X[:, columns]`` as a new dense matrix."""
        position_by_feature = np.full(self.width, -1)
        position_by_feature[columns] = np.arange(len(columns))
        positions = position_by_feature[self.indices]
        is_selected = positions >= 0
        matrix = np.zeros((self.n_rows, len(columns)))
        matrix[self.row_of[is_selected], positions[is_selected]] = self.values[
            is_selected
        ]
        return matrix


def aggregate_blocks(
    rows: DataFrame,
    summarize: Callable[[Block], Summary],
    n_bytes: int,
    combine: Callable[[Any, Any], Any] = operator.add,
) -> Summary:
    """Summarize labelled rows block by block in one pass, and merge the summaries by key.

    ``n_bytes`` is the approximate size of one summary.
    """
    return fold_blocks(
        rows, lambda blocks: _merged(map(summarize, blocks), combine), n_bytes, combine
    )


def fold_blocks(
    rows: DataFrame,
    fold: Callable[[Iterator[Block]], Summary],
    n_bytes: int,
    combine: Callable[[Any, Any], Any] = operator.add,
) -> Summary:
    """Like :func:`aggregate_blocks`, but each task accumulates its summary in place."""
    width = get_num_features(rows)
    part_expr = "part" if "part" in rows.columns else f"{TRAIN} as part"
    result = reduce_partitions(
        rows.selectExpr("label", part_expr, "features.indices", "features.values"),
        lambda batches: fold(_blocks(batches, width)),
        n_bytes,
        lambda *summaries: _merged(summaries, combine),
    )
    return result or {}


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[Block]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            yield Block(batch.slice(start, ROWS_PER_BLOCK), width)


def _merged(
    summaries: Iterable[Summary], combine: Callable[[Any, Any], Any]
) -> Summary:
    result = {}
    for summary in summaries:
        for key, value in summary.items():
            result[key] = combine(result[key], value) if key in result else value
    return result


def _scatter_sum(
    targets: np.ndarray,
    result: np.ndarray,
    factors: np.ndarray,
    weights: np.ndarray,
    sources: np.ndarray,
) -> np.ndarray:
    """Apply ``result[targets[k]] += factors[k] * weights[sources[k]]`` for each entry ``k``."""
    if weights.ndim == 1:
        result += np.bincount(targets, factors * weights[sources], len(result))
        return result
    sort_order = np.argsort(targets, kind="stable")
    n_terms = np.bincount(targets)
    offsets = np.cumsum(n_terms) - n_terms
    # Targets with the same number of terms form a rectangular array, which is summed in one call.
    for count in np.unique(n_terms[n_terms > 0]):
        target_group = np.flatnonzero(n_terms == count)
        for chunk in np.array_split(
            target_group, math.ceil(len(target_group) * count / _TERMS_PER_CHUNK)
        ):
            terms = sort_order[offsets[chunk, np.newaxis] + np.arange(count)]
            result[chunk] += np.einsum(
                "tk,tkc->tc", factors[terms], weights[sources[terms]]
            )
    return result
