"""Principal component analysis: exact, or randomized when the covariance matrix is too large."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from scorewright.errors import UnusableDataError, warn_not_converged
from scorewright.functions.vectors import get_num_features
from scorewright.operators.blocks import Block, fold_blocks
from scorewright.operators.moments import Moments, require_width_within_limit

# A component with less than this fraction of the first one's variance is floating-point noise.
VARIANCE_TOLERANCE = 1e-12

N_OVERSAMPLES = 20
INIT_NOISE_SCALE = 0.3
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.01

# The loadings must fit in memory, and at most this many of their values are broadcast at a time.
MAX_RANDOMIZED_PCA_WIDTH = 2**20
MAX_BROADCAST_VALUES = 2**23


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-norm ``loadings`` columns by descending variance, each with its largest entry positive."""

    variances: np.ndarray
    loadings: np.ndarray
    total_variance: float

    @property
    def numbers(self) -> range:
        """The 1-based component numbers."""
        return range(1, len(self.variances) + 1)

    @property
    def cumulative_share(self) -> np.ndarray:
        """The cumulative explained variance ratio."""
        return np.cumsum(self.variances) / self.total_variance


def fit_exact_pca(moments: Moments, k: int) -> PrincipalComponents:
    """Compute the top ``k`` components of the unscaled features."""
    if not moments.std.any():
        raise UnusableDataError("principal components need a feature that varies")
    return _decompose_covariance(moments.covariance, k)


def fit_standardized_pca(moments: Moments, k: int) -> PrincipalComponents:
    """Compute the top ``k`` components of the standardized features, treating constants as 0."""
    return _decompose_covariance(
        moments.covariance * np.outer(moments.scale, moments.scale), k
    )


def fit_randomized_pca(
    df: DataFrame, moments: Moments, k: int, seed: int = 0
) -> PrincipalComponents:
    """Compute up to ``k`` top components by randomized subspace iteration (Halko et al., 2011).

    Each iteration multiplies a thin orthonormal basis by the covariance, without materializing that
    matrix or centring the rows. This takes one pass, or one per slice if the basis is too large to
    broadcast. Iteration stops once the cumulative explained variance converges at every component.
    The returned variances are exact for the returned loadings.
    """
    if moments.n_rows < 2:
        raise UnusableDataError("principal components need at least two rows")
    width = require_width_within_limit(get_num_features(df), MAX_RANDOMIZED_PCA_WIDTH)
    n_directions = min(k + N_OVERSAMPLES, width)
    n_slices = 1 + width * n_directions // MAX_BROADCAST_VALUES

    sketch = _initial_basis(moments.std, n_directions, seed)
    explained_var = 0.0
    for iteration in range(1, MAX_ITERATIONS + 1):
        basis = np.linalg.qr(sketch).Q
        slices = np.array_split(basis, n_slices, axis=1)
        sketch = np.hstack(
            [_multiply_by_covariance(df, moments, directions) for directions in slices]
        )
        variances, rotation = _leading_eigenvectors(basis.T @ sketch, k)
        prev_explained_var = explained_var
        explained_var = np.cumsum(variances)
        # Estimate the remaining gain: on a flat spectrum, gains decay like 1 / iteration^2.
        remaining_gain = (explained_var - prev_explained_var) * iteration
        if np.all(remaining_gain <= CONVERGENCE_TOLERANCE * explained_var):
            break
    else:
        warn_not_converged(
            "subspace iteration", f"it used all {MAX_ITERATIONS} iterations"
        )
    return PrincipalComponents(
        variances, _normalize_signs(basis @ rotation), float(np.sum(moments.std**2))
    )


def exceeds_variance_tolerance(variances: np.ndarray) -> np.ndarray:
    """Return a mask of components with variance above numerical noise, relative to the first."""
    return variances >= VARIANCE_TOLERANCE * variances[0]


def project_features(loadings: np.ndarray) -> Column:
    """Project the uncentred features onto ``loadings``, returning an array column.

    Each row is summed independently in index order, so identical features give identical results.
    """
    width, k = loadings.shape
    contiguous_loadings = np.ascontiguousarray(loadings)

    @arrow_udf("array<double>")
    def project(indices: pa.Array, values: pa.Array) -> pa.Array:
        block = Block(pa.record_batch({"indices": indices, "values": values}), width)
        offsets = np.arange(block.n_rows + 1, dtype=np.int32) * k
        return pa.ListArray.from_arrays(
            offsets, block.times(contiguous_loadings).ravel()
        )

    return project("features.indices", "features.values")


def _initial_basis(std: np.ndarray, n_directions: int, seed: int) -> np.ndarray:
    """Return the highest-variance feature axes, with noise so that other features can contribute."""
    noise_scale = INIT_NOISE_SCALE * std / (np.linalg.norm(std) or 1.0)
    directions = (
        np.random.default_rng(seed).standard_normal((n_directions, len(std)))
        * noise_scale
    )
    directions[np.arange(n_directions), np.argsort(-std)[:n_directions]] += 1.0
    return directions.T


def _multiply_by_covariance(
    df: DataFrame, moments: Moments, basis: np.ndarray
) -> np.ndarray:
    projected_mean = moments.mean @ basis
    broadcast_basis = df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(basis)
    )

    def multiply(blocks: Iterator[Block]) -> dict[str, np.ndarray]:
        product = np.zeros_like(broadcast_basis.value)
        score_sum = np.zeros_like(projected_mean)
        for block in blocks:
            scores = block.times(broadcast_basis.value) - projected_mean
            block.transposed_times(scores, onto=product)
            score_sum += scores.sum(axis=0)
        return {"product": product, "drift": score_sum}

    try:
        sums = fold_blocks(df, multiply, basis.nbytes)
    finally:
        broadcast_basis.unpersist()
    return (sums["product"] - np.outer(moments.mean, sums["drift"])) / (
        moments.n_rows - 1
    )


def _decompose_covariance(covariance: np.ndarray, k: int) -> PrincipalComponents:
    if k > len(covariance):
        raise UnusableDataError(
            f"{len(covariance)} features are too few for {k} components"
        )
    variances, loadings = _leading_eigenvectors(covariance, k)
    return PrincipalComponents(
        variances, _normalize_signs(loadings), float(np.trace(covariance))
    )


def _leading_eigenvectors(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return np.maximum(eigenvalues[::-1][:k], 0.0), eigenvectors[:, ::-1][:, :k]


def _normalize_signs(loadings: np.ndarray) -> np.ndarray:
    dominant_loadings = [column[np.argmax(np.abs(column))] for column in loadings.T]
    return loadings * np.sign(dominant_loadings)
