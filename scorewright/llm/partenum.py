"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into size bands, within which a Jaccard threshold bounds the Hamming distance
between similar sets. The feature domain is split into partitions, and each partition into parts.
A signature hashes a set's features in one subset of a partition's parts, and all leave-one-out
subsets are enumerated. There are enough partitions that similar sets differ by at most one feature
in several of them, so they always share several signatures.

This redundancy protects against skew from frequent signatures: a set can drop its ``spare`` most
frequent ones. A set with more than ``allowance`` signatures unique to it cannot have a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np

from scorewright.llm.ragged import (
    segment_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from scorewright.llm.words import mix64

PARTS = 3
SUBSETS = tuple(combinations(range(PARTS), PARTS - 1))

# Set size ratio between consecutive bands, and headroom over the minimum partition count.
BAND_GROWTH = Fraction(3, 2)
PARTITION_SCALE_FACTOR = Fraction(5, 4)
EXTRA_PARTITIONS = 2

_SMALLEST_BAND, _LARGEST_SET = 8, 2**31


class BandEntries(NamedTuple):
    """The (set, band) pairs in which a match is possible, with their signature mismatch limits."""

    sets: np.ndarray
    bands: np.ndarray
    allowance: np.ndarray
    spare: np.ndarray


@dataclass(frozen=True)
class SignatureScheme:
    """Size bands and partition counts for a Jaccard threshold."""

    threshold: Fraction

    @cached_property
    def largest_sizes(self) -> np.ndarray:
        """The maximum set size per band. Similar sets are at most one band apart."""
        sizes = [_SMALLEST_BAND]
        while sizes[-1] < _LARGEST_SET:
            sizes.append(math.ceil(sizes[-1] * max(BAND_GROWTH, 1 / self.threshold)))
        return np.array(sizes)

    @cached_property
    def n_partitions(self) -> np.ndarray:
        """The number of partitions per band.

        ``k`` differing features can change all signatures of at most ``k / 2`` partitions.
        """
        min_partitions = (self.max_difference(self.largest_sizes) // 2 + 1).tolist()
        return np.array(
            [
                math.ceil(n * PARTITION_SCALE_FACTOR) + EXTRA_PARTITIONS
                for n in min_partitions
            ]
        )

    def max_difference(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets, given the smaller size."""
        ratio = (1 - self.threshold) / self.threshold
        return smaller_sizes * ratio.numerator // ratio.denominator

    def entries(self, sizes: np.ndarray) -> BandEntries:
        """Return band entries for non-empty sets, in input order.

        Each pair of sets is compared in the smaller set's band.
        """
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band, max_band = np.searchsorted(
            self.largest_sizes, [min_match_sizes, sizes]
        )
        n_bands = (max_band - min_band + 1) * (sizes > 0)
        set_ids = parent_indices(n_bands)
        bands = concat_ranges(min_band, n_bands)
        n_partitions = self.n_partitions[bands]
        max_distance = self.max_difference(
            np.minimum(sizes[set_ids], self.largest_sizes[bands])
        )
        # One difference changes all but one signature of a partition; a second can change the last.
        allowance = np.minimum(
            (PARTS - 1) * max_distance, (PARTS - 2) * n_partitions + max_distance
        )
        return BandEntries(
            set_ids, bands, allowance, len(SUBSETS) * n_partitions - allowance - 1
        )

    def signatures(
        self, features: np.ndarray, offsets: np.ndarray, entries: BandEntries
    ) -> tuple:
        """Return all signatures and their entry indices for sets of 64-bit feature hashes."""
        sizes = np.diff(offsets)[entries.sets]
        n_partitions = self.n_partitions[entries.bands]
        hashes = features[concat_ranges(offsets[entries.sets], sizes)]
        # Parts are hash ranges, so a set's sorted features are already grouped by part.
        part_offsets = lengths_to_offsets(PARTS * n_partitions)
        part_ids = (hashes >> 33).astype(np.int64) * np.repeat(
            PARTS * n_partitions, sizes
        ) >> 31
        counts = np.bincount(
            part_ids + np.repeat(part_offsets[:-1], sizes), minlength=part_offsets[-1]
        )
        part_sums = segment_sums(hashes, lengths_to_offsets(counts)).reshape(-1, PARTS)

        subset_sums = np.column_stack(
            [sum(part_sums[:, part] for part in subset) for subset in SUBSETS]
        )
        slots = concat_ranges(
            (entries.bands + 1) << 40, len(SUBSETS) * n_partitions
        ).astype(np.uint64)
        signatures = (subset_sums.ravel() + mix64(slots)).view(np.int64)
        return signatures, parent_indices(len(SUBSETS) * n_partitions)
