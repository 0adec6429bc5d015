"""Feature means, standard deviations and covariances per class and split, computed in one pass.

Moments of disjoint sets of rows can be merged exactly, so a single pass provides the feature
scaling for every cross-validation fit, for each class and for the whole dataset.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop, when

from scorewright.errors import UnusableDataError
from scorewright.functions.vectors import (
    ROW_MARKER,
    explode_active_entries,
    get_num_features,
)
from scorewright.operators.blocks import Block, aggregate_blocks
from scorewright.operators.splitting import TRAIN

# Maximum feature counts for holding one value per feature, or per feature pair, in memory.
MAX_MODEL_WIDTH = 2**22
MAX_COVARIANCE_WIDTH = 2**12


class Moments(NamedTuple):
    """Row count, feature means, and the sums of squared deviations (or the full scatter matrix)."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def squares(self) -> np.ndarray:
        """Each feature's sum of squared deviations; exactly 0 for a constant feature."""
        return self.scatter if self.scatter.ndim == 1 else np.diag(self.scatter)

    @property
    def std(self) -> np.ndarray:
        """Sample standard deviations."""
        return np.sqrt(self.squares / max(self.n_rows - 1, 1))

    @property
    def scale(self) -> np.ndarray:
        """Factors that scale each feature to unit variance; 0 for a constant feature."""
        return safe_reciprocal(self.std)

    @property
    def population_variance(self) -> np.ndarray:
        """Population variances, using the row count as the divisor."""
        return self.squares / max(self.n_rows, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix, for moments from :func:`compute_grouped_covariance`."""
        return self.scatter / max(self.n_rows - 1, 1)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        return Moments(*_merge_moments(self, other))

    def variances_along(self, directions: np.ndarray) -> np.ndarray:
        """Return the sample variance of the rows' dot products with each ``directions`` column."""
        return np.sum(directions * (self.covariance @ directions), axis=0)


class GroupedMoments:
    """Moments per ``(part, label)`` group, which can be merged over any set of groups."""

    def __init__(
        self, groups: Mapping[tuple[int, int], Moments], scatter_shape: tuple[int, ...]
    ):
        self.groups = dict(sorted(groups.items()))
        self._empty = Moments(0, np.zeros(scatter_shape[0]), np.zeros(scatter_shape))

    def merged(self, other: GroupedMoments) -> GroupedMoments:
        """Return these moments merged with ``other``, group by group."""
        groups = dict(self.groups)
        for key, moments in other.groups.items():
            groups[key] = groups.get(key, self._empty).merged(moments)
        return GroupedMoments(groups, self._empty.scatter.shape)

    def over(
        self, parts: Collection[int] | None = None, label: int | None = None
    ) -> Moments:
        """Return the merged moments for ``parts`` and ``label``; ``None`` selects all."""
        total = self._empty
        for (part, group_label), moments in self.groups.items():
            if (parts is None or part in parts) and label in (None, group_label):
                total = total.merged(moments)
        return total

    def by_class(self, parts: Collection[int] | None = None) -> tuple[Moments, Moments]:
        """Return the moments of the negative and of the positive rows in ``parts``."""
        return self.over(parts, 0), self.over(parts, 1)

    def class_counts(self, parts: Collection[int] | None = None) -> tuple[int, int]:
        """Return the negative and positive row counts in ``parts``."""
        negatives, positives = self.by_class(parts)
        return negatives.n_rows, positives.n_rows


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values``, or 0 where a value is 0."""
    return np.divide(1.0, values, out=np.zeros(len(values)), where=values != 0)


def sparse_moments(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_stored``, ``mean`` and ``squares`` of the stored values per feature ``index``.

    The ``ROW_MARKER`` index holds the row count. The result size depends on the number of features,
    not rows, and it can be maintained as a streaming aggregation.
    """
    is_constant = F.min("value") == F.max("value")
    sum_squares = var_pop("value") * count("*")
    return (
        df.select(*group_cols, explode_active_entries())
        .groupBy(*group_cols, "index")
        .agg(
            count("*").alias("n_stored"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            when(is_constant, 0.0).otherwise(sum_squares).alias("squares"),
        )
    )


def collect_grouped_moments(moments_df: DataFrame, width: int) -> GroupedMoments:
    """Collect the output of :func:`sparse_moments` and account for the implicit zeros."""
    require_width_within_limit(width, MAX_MODEL_WIDTH)
    moments_pdf = moments_df.toArrow().to_pandas()
    moments_pdf = moments_pdf.assign(
        part=moments_pdf.get("part", TRAIN), label=moments_pdf.get("label", 0)
    )
    groups = {}
    for (part, label), group in moments_pdf.groupby(["part", "label"]):
        stats = group.set_index("index")[["n_stored", "mean", "squares"]]
        n_rows = int(stats.at[ROW_MARKER, "n_stored"])
        n_stored, mean, sum_squares = (
            stats.reindex(range(width), fill_value=0).to_numpy(float).T
        )
        density = n_stored / n_rows
        scatter = sum_squares + mean**2 * density * (n_rows - n_stored)
        groups[int(part), int(label)] = Moments(n_rows, mean * density, scatter)
    return GroupedMoments(groups, (width,))


def compute_grouped_moments(df: DataFrame) -> GroupedMoments:
    """Compute per-feature moments, grouped by ``part`` and ``label`` where those columns exist."""
    group_cols = [name for name in ("part", "label") if name in df.columns]
    return collect_grouped_moments(sparse_moments(df, group_cols), get_num_features(df))


def compute_grouped_covariance(df: DataFrame) -> GroupedMoments:
    """Like :func:`compute_grouped_moments`, but with full covariance matrices."""
    width = require_width_within_limit(get_num_features(df), MAX_COVARIANCE_WIDTH)
    n_groups = 8 if "part" in df.columns else 2
    groups = aggregate_blocks(
        df, _block_moments, n_groups * 8 * width**2, _merge_moments
    )
    return GroupedMoments(
        {key: Moments(*moments) for key, moments in groups.items()}, (width, width)
    )


def require_width_within_limit(width: int, limit: int) -> int:
    """Return ``width``, raising if it exceeds ``limit`` as the model would not fit in memory."""
    if width > limit:
        raise UnusableDataError(
            f"{width} features are more than this model can hold ({limit})"
        )
    return width


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two ``(n_rows, mean, scatter)`` tuples using the Chan, Golub and LeVeque update."""
    (n_left, left_mean, left_scatter), (n_right, right_mean, right_scatter) = (
        left,
        right,
    )
    if not (n_left and n_right):
        return left if n_left else right
    n_rows = n_left + n_right
    delta = right_mean - left_mean
    delta_product = delta * delta if left_scatter.ndim == 1 else np.outer(delta, delta)
    scatter = left_scatter + right_scatter + delta_product * (n_left * n_right / n_rows)
    return n_rows, left_mean + delta * (n_right / n_rows), scatter


def _block_moments(block: Block) -> dict[tuple[int, int], tuple]:
    groups = {}
    for part, label in set(zip(block.parts.tolist(), block.labels.tolist())):
        group = block.where((block.parts == part) & (block.labels == label))
        matrix = group.dense(np.arange(block.width))
        # Shift by the first row so that constant features have exactly zero variance.
        origin = matrix[0].copy()
        matrix -= origin
        offset = matrix.mean(axis=0)
        matrix -= offset
        groups[part, int(label)] = (group.n_rows, origin + offset, matrix.T @ matrix)
    return groups
