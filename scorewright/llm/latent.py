"""Build TF-IDF passage vectors and fit their latent space with a distributed randomized SVD.

Terms are hashed into a fixed number of buckets, so that no statistic grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from scorewright.llm.ragged import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from scorewright.llm.texts import iter_text_chunks
from scorewright.llm.words import Words, terms
from scorewright.operators.blocks import Block
from scorewright.operators.reduction import reduce_partitions

N_BUCKETS = 2**18
SECTION_WORDS = 16
WINDOW_WORDS = 2 * SECTION_WORDS

SVD_OVERSAMPLES = 16
POWER_ITERATIONS = 1

_PADDING_BUCKET = N_BUCKETS
_TERM_WEIGHTS = np.append(0, 1 + np.log(np.arange(1, WINDOW_WORDS + 1))).astype(
    np.float32
)
_PASSAGES_PER_MATMUL = 32
_PASSAGES_PER_SUM = 16
# Eigenvalues below this fraction of the largest one are treated as rounding noise.
_NEGLIGIBLE_WEIGHT = 1e-6


@dataclass(frozen=True)
class Passages:
    """One row per passage: its text index, starting word offset, term buckets and term counts."""

    texts: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def windows(cls, words: Words) -> Passages:
        """Build windows with 50% overlap, so any run of ``SECTION_WORDS`` words fits in one."""
        n_windows = np.maximum(
            -(-words.lengths // SECTION_WORDS) - 1, words.lengths > 0
        )
        text_indices = parent_indices(n_windows)
        starts = SECTION_WORDS * concat_ranges(0, n_windows)
        return cls._cut(words, text_indices, starts, words.lengths[text_indices])

    @classmethod
    def sections(cls, words: Words) -> Passages:
        """Split each text evenly into sections of at most ``SECTION_WORDS`` words."""
        n_sections = -(-words.lengths // SECTION_WORDS)
        text_indices = parent_indices(n_sections)
        section_indices = concat_ranges(0, n_sections)
        starts, ends = (
            np.array([section_indices, section_indices + 1])
            * words.lengths[text_indices]
            // n_sections[text_indices]
        )
        return cls._cut(words, text_indices, starts, ends)

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return the weights of ``buckets``: sublinear TF times ``idf``, L2-normalized per row."""
        weights = _TERM_WEIGHTS.take(self.counts) * idf.take(self.buckets)
        return weights / np.sqrt(np.einsum("pw,pw->p", weights, weights))[:, np.newaxis]

    @classmethod
    def _cut(
        cls,
        words: Words,
        text_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Passages:
        padded = np.append(
            term_buckets(words), np.full(WINDOW_WORDS, _PADDING_BUCKET, np.int32)
        )
        buckets = sliding_window_view(padded, WINDOW_WORDS)[
            words.offsets[text_indices] + starts
        ]
        buckets[np.arange(WINDOW_WORDS) >= (ends - starts)[:, np.newaxis]] = (
            _PADDING_BUCKET
        )
        buckets.sort(axis=1)
        run_starts = np.flatnonzero(run_start_mask(buckets))
        counts = np.zeros(buckets.size, np.uint8)
        counts[run_starts] = np.diff(run_starts, append=buckets.size)
        return cls(text_indices, starts, buckets, counts.reshape(buckets.shape))


def term_buckets(words: Words) -> np.ndarray:
    """Return the hash bucket of each word."""
    return (words.distinct_hashes % N_BUCKETS).astype(np.int32)[words.codes]


def build_column_index(buckets: np.ndarray) -> np.ndarray:
    """Map the given buckets to 1-based matrix columns, and all other buckets to 0."""
    is_used = np.bincount(buckets, minlength=N_BUCKETS + 1) > 0
    return (np.cumsum(is_used) * is_used).astype(np.int32)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each bucket's smoothed IDF over the windows of all texts, and the window count."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(N_BUCKETS + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            windows = Passages.windows(terms(chunk["text"]))
            present_buckets = windows.buckets[windows.counts > 0]
            totals[:_PADDING_BUCKET] += np.bincount(
                present_buckets, minlength=N_BUCKETS
            )[:_PADDING_BUCKET]
            totals[_PADDING_BUCKET] += len(windows.texts)
        return totals

    totals = reduce_partitions(texts, count_frequencies, 8 * N_BUCKETS)
    totals = count_frequencies(iter(())) if totals is None else totals
    idf = np.log((totals[_PADDING_BUCKET] + 2) / (totals[:_PADDING_BUCKET] + 1))
    return np.append(idf, 0).astype(np.float32), int(totals[_PADDING_BUCKET])


def to_sparse_batch(columns: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """Convert passages to the ``indices`` and ``values`` that :func:`randomized_svd` expects."""
    is_stored = (columns > 0) & (weights > 0)
    offsets = lengths_to_offsets(is_stored.sum(axis=1))
    indices = columns[is_stored]
    values = weights[is_stored].astype(np.float64)
    return pa.record_batch(
        {"indices": list_array(offsets, indices), "values": list_array(offsets, values)}
    )


def randomized_svd(matrix: DataFrame, width: int, rank: int, seed: int = 0) -> tuple:
    """Compute the leading singular values and right singular vectors (Halko et al., 2011).

    Each pass multiplies a thin basis by the stored sparse matrix and then by its transpose. Rows
    stay on the executors, and only basis-sized products are merged.
    """

    def multiply_gram(basis: np.ndarray) -> np.ndarray:
        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            blocks = (Block(batch, width) for batch in batches)
            return sum(
                (block.transposed_times(block.times(basis)) for block in blocks),
                0 * basis,
            )

        return reduce_partitions(matrix, multiply_partition, basis.nbytes)

    shape = (width, min(rank + SVD_OVERSAMPLES, width))
    sketch = np.random.default_rng(seed).standard_normal(shape)
    for _ in range(POWER_ITERATIONS + 2):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
        basis @ eigenvectors[:, top_indices],
    )


def compute_sketch(
    columns: np.ndarray, weights: np.ndarray, probe: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ probe`` for passages ``X``. Sketches of row partitions can be summed."""
    nonzero_indices = np.flatnonzero((columns > 0) & (weights > 0))
    column_ids = columns.take(nonzero_indices).astype(np.min_scalar_type(len(probe)))
    nonzero_indices = nonzero_indices[np.argsort(column_ids, kind="stable")]
    counts = np.bincount(column_ids, minlength=len(probe))
    # Pad each column's passages into fixed-length rows so that project() can be reused for X.T.
    row_offsets = lengths_to_offsets(-(-counts // _PASSAGES_PER_SUM))
    positions = concat_ranges(row_offsets[:-1] * _PASSAGES_PER_SUM, counts)
    shape = (row_offsets[-1], _PASSAGES_PER_SUM)
    passage_indices = np.zeros(shape, np.intp)
    padded_weights = np.zeros(shape, np.float32)
    passage_indices.put(positions, nonzero_indices // columns.shape[1])
    padded_weights.put(positions, weights.take(nonzero_indices))
    partial_sums = project(
        passage_indices, padded_weights, project(columns, weights, probe)
    )
    sketch = np.zeros(probe.shape)
    sketch[counts > 0] = np.add.reduceat(partial_sums, row_offsets[:-1][counts > 0])
    return sketch


def basis_from_sketch(probe: np.ndarray, sketch: np.ndarray, rank: int) -> np.ndarray:
    """Recover the top right singular vectors from :func:`compute_sketch` (Tropp et al., 2017)."""
    eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ sketch)
    is_significant = eigenvalues > _NEGLIGIBLE_WEIGHT * eigenvalues[-1]
    gram_factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(gram_factor, full_matrices=False).U[:, :rank]


def project(columns: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project passages into the latent space, in small batches for CPU cache locality."""
    projected = np.empty((len(columns), 1, basis.shape[1]), np.float32)
    for start in range(0, len(columns), _PASSAGES_PER_MATMUL):
        rows = slice(start, start + _PASSAGES_PER_MATMUL)
        np.matmul(
            weights[rows, np.newaxis],
            basis.take(columns[rows], axis=0),
            out=projected[rows],
        )
    return projected[:, 0]
