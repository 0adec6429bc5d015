"""Text shingle sets and exact pairwise Jaccard comparison between two blocks of sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from scorewright.llm.ragged import (
    segment_sums,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
)
from scorewright.llm.words import tokenize_lowercase

_FEATURES_PER_MATMUL = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted ascending, stored as a flat array with offsets."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build the set of distinct lowercase word shingles for each text."""
        shingles, offsets = tokenize_lowercase(texts).shingles(shingle_size)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        return cls(
            shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
        )

    @classmethod
    def of_lists(cls, hash_lists: pa.ListArray) -> ShingleSets:
        """Build shingle sets from Arrow lists of int64 hashes."""
        features = hash_lists.flatten().to_numpy().view(np.uint64)
        return cls(features, lengths_to_offsets(hash_lists.value_lengths().to_numpy()))

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.features[start:end]) for start, end in bounds
        ]

    def keys(self) -> np.ndarray:
        """Return each set's fingerprint truncated to an int64."""
        return np.frombuffer(b"".join(self.fingerprints()), np.int64)[::2].copy()


def are_similar(
    left: ShingleSets, right: ShingleSets, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the left/right pairs whose Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by multiplying indicator matrices over the shared features.
    """
    shared_features = np.intersect1d(left.features, right.features)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(shared_features), _FEATURES_PER_MATMUL):
        features = shared_features[start : start + _FEATURES_PER_MATMUL]
        overlaps += (
            _indicator_matrix(left, features) @ _indicator_matrix(right, features).T
        ).astype(np.int64)
    union_sizes = left.sizes[:, np.newaxis] + right.sizes - overlaps
    return overlaps * threshold.denominator >= union_sizes * threshold.numerator


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes = np.arange(max(left.max(initial=0), right.max(initial=0)) + 1)
    roots = nodes.copy()
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        needs_merge = roots[left] != roots[right]
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
    return roots[roots != nodes], nodes[roots != nodes]


def _indicator_matrix(sets: ShingleSets, features: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(
        (sets.features >= features[0]) & (sets.features <= features[-1])
    )
    columns = np.searchsorted(features, sets.features[candidates])
    is_match = features[columns] == sets.features[candidates]
    matrix = np.zeros((len(sets.sizes), len(features)), np.float32)
    matrix[parent_indices(sets.sizes)[candidates[is_match]], columns[is_match]] = 1
    return matrix
