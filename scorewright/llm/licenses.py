"""License detection using MinHash LSH over sliding windows, verified by shingle containment.

Texts and templates are represented as sequences of two-word shingles. Templates are split into
short sections, and each section is indexed at the smallest of four scales where it is guaranteed
to fit in a window. A window spans three blocks of 1, 2, 4 or 8 shingles, with a stride of one
block. The containment threshold gives a lower bound on the Jaccard similarity between a section
and a matching window, which determines the number of bands. Each collision yields a candidate
template and position, for which the exact containment is then computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from scorewright.llm.license_templates import LicenseTemplate, standard_templates
from scorewright.llm.ragged import lengths_to_offsets, concat_ranges
from scorewright.llm.texts import apply_text_udf
from scorewright.llm.words import terms

SHINGLE_WORDS = 2
BLOCK_SIZES = (1, 2, 4, 8)
BLOCKS_PER_WINDOW = 3
ROWS_PER_BAND = 2

_MATCHES_SCHEMA = (
    "array<struct<license: string, category: string, containment: double,"
    " first_word: long, end_word: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    text_col: str = "text",
    min_containment: float = 0.8,
    collision_probability: float = 0.999,
) -> DataFrame:
    """Add a ``license_matches`` array column, ordered by text position, without a shuffle.

    A template matches when a span of roughly its length contains at least ``min_containment`` of
    its shingles, ignoring case and punctuation. Each match has the ``license``, its ``category``,
    the exact ``containment`` and the word range from ``first_word`` to ``end_word``. Overlaps are
    resolved in favour of the best match. A copy with changed or missing words that still meets the
    containment threshold is found with probability at least ``collision_probability``. Null and
    empty texts have no matches.
    """
    templates = standard_templates() if templates is None else templates
    index = LicenseIndex(templates, min_containment, collision_probability)
    match_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    matches = apply_text_udf(
        lambda texts: pa.array(index.scan(texts), match_type), _MATCHES_SCHEMA, text_col
    )
    return docs.withColumn("license_matches", matches)


def required_num_bands(similarity: float, probability: float) -> int:
    """Return the minimum band count for a target collision probability at a Jaccard similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log1p(-probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


class LicenseMatch(NamedTuple):
    """A license detected in a text."""

    license: str
    category: str
    containment: float
    first_word: int
    end_word: int


@dataclass(frozen=True)
class _SectionIndex:
    """Template IDs, offsets within the template and band keys for sections of one block size."""

    templates: np.ndarray
    starts: np.ndarray
    keys: np.ndarray


class LicenseIndex:
    """LSH index of template band keys and shingle sets. Templates with no words never match."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment: float,
        probability: float,
    ):
        self.templates = templates
        self.min_containment = min_containment
        texts = pa.array([template.text or "" for template in templates], pa.string())
        shingles, offsets = terms(texts).shingles(SHINGLE_WORDS)
        self.lengths = np.diff(offsets).tolist()
        sequences = [
            shingles[pos : pos + length] for pos, length in zip(offsets, self.lengths)
        ]
        self.shingle_sets = [frozenset(sequence.tolist()) for sequence in sequences]

        sections: dict[int, list] = {size: [] for size in BLOCK_SIZES}
        for template_id, sequence in enumerate(sequences):
            for start, section in _split_sections(sequence):
                size = min(
                    size
                    for size in BLOCK_SIZES
                    if len(section) <= _max_section_length(size)
                )
                sections[size].append((template_id, start, section))
        self.scales = {
            size: self._scale(size, group, probability)
            for size, group in sections.items()
            if group
        }

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the license matches for each text."""
        shingles, offsets = terms(texts).shingles(SHINGLE_WORDS)
        verified: list[set] = [set() for _ in range(len(texts))]
        for text_id, template_id, pos in self._candidates(shingles, offsets):
            match = self.verify(
                shingles[offsets[text_id] : offsets[text_id + 1]], template_id, pos
            )
            if match:
                verified[text_id].add(match)
        return [_resolve_overlapping_matches(matches) for matches in verified]

    def verify(
        self, shingles: np.ndarray, template_id: int, position: int
    ) -> tuple[int, LicenseMatch] | None:
        """Return ``(ranking score, match)`` if the template starts near ``position``, else None."""
        expected = self.shingle_sets[template_id]
        length = self.lengths[template_id]
        offset = max(0, position - length // 4)
        end = (
            position
            + length
            + length // 4
            + min(2 * length, BLOCKS_PER_WINDOW * BLOCK_SIZES[-1])
        )
        span = shingles[offset:end].tolist()
        n_found = len(expected.intersection(span))
        if n_found / len(expected) < self.min_containment:
            return None
        start, last = _densest_run(
            [i for i, shingle in enumerate(span, offset) if shingle in expected]
        )
        name, category, _ = self.templates[template_id]
        match = LicenseMatch(
            name, category, n_found / len(expected), start, last + SHINGLE_WORDS
        )
        return n_found - 2 * (len(expected) - n_found), match

    def _scale(
        self, block_size: int, sections: list[tuple], probability: float
    ) -> _SectionIndex:
        template_ids, starts, shingles = zip(*sections)
        n_bands = 1
        for n_shingles in {len(set(section)) for section in shingles}:
            min_overlap = math.ceil(self.min_containment * n_shingles - 1e-9)
            similarity = min_overlap / (
                BLOCKS_PER_WINDOW * block_size + n_shingles - min_overlap
            )
            n_bands = max(n_bands, required_num_bands(similarity, probability))
        values = np.concatenate(shingles).astype(np.uint32)
        offsets = lengths_to_offsets([len(section) for section in shingles])[:-1]
        permuted = (_apply_permutations(values, band) for band in range(n_bands))
        keys = [_key(np.minimum.reduceat(rows, offsets, axis=1)) for rows in permuted]
        return _SectionIndex(np.array(template_ids), np.array(starts), np.array(keys))

    def _candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return distinct candidates as (text ID, template ID, estimated start position)."""
        # Pad texts into separate blocks so adjacent texts cannot affect each other's results.
        lengths = np.diff(offsets)
        max_block_size = BLOCK_SIZES[-1]
        starts = lengths_to_offsets(
            (lengths // max_block_size + BLOCKS_PER_WINDOW) * max_block_size
        )
        padded = np.zeros(starts[-1], np.uint32)
        padded[concat_ranges(starts[:-1], lengths)] = shingles

        window_starts, template_ids, section_starts = np.hstack(
            [np.zeros((3, 0), int), *self._hits(padded)]
        )
        text_ids = np.searchsorted(starts, window_starts, side="right") - 1
        positions = window_starts - starts[text_ids]
        candidates = np.column_stack(
            [text_ids, template_ids, positions - section_starts]
        )
        return np.unique(candidates[positions < lengths[text_ids]], axis=0).tolist()

    def _hits(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield collisions per band and scale as (window starts, template IDs, section starts)."""
        for band in range(
            max((len(scale.keys) for scale in self.scales.values()), default=0)
        ):
            blocks = _apply_permutations(values, band)
            for size in BLOCK_SIZES:
                if size > 1:
                    blocks = np.minimum(blocks[:, 0::2], blocks[:, 1::2])
                scale = self.scales.get(size)
                if scale and band < len(scale.keys):
                    minhashes = np.minimum(
                        np.minimum(blocks[:, :-2], blocks[:, 1:-1]), blocks[:, 2:]
                    )
                    windows, sections = _match_band_keys(
                        _key(minhashes), scale.keys[band]
                    )
                    yield np.array(
                        [
                            windows * size,
                            scale.templates[sections],
                            scale.starts[sections],
                        ]
                    )


def _max_section_length(block_size: int) -> int:
    """Return the maximum number of consecutive shingles that fit in a window at any alignment."""
    return (BLOCKS_PER_WINDOW - 1) * block_size + 1


def _split_sections(shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Split a template evenly into sections that fit a window, yielding ``(start, section)``.

    If the whole template meets the containment threshold, at least one section does too.
    """
    n_sections = math.ceil(len(shingles) / _max_section_length(BLOCK_SIZES[-1]))
    for indices in (
        np.array_split(np.arange(len(shingles)), n_sections) if n_sections else ()
    ):
        yield indices[0], shingles[indices]


def _apply_permutations(values: np.ndarray, band: int) -> np.ndarray:
    """Apply each of the band's 32-bit MinHash permutations to ``values``."""
    shape = (2, ROWS_PER_BAND, 1)
    multipliers, increments = np.random.default_rng(band).integers(
        0, 2**32, shape, np.uint32
    )
    permuted = values * (multipliers | 1)
    permuted += increments
    return permuted


def _key(minhashes: np.ndarray) -> np.ndarray:
    key = np.zeros(minhashes.shape[1], np.uint32)
    for row in minhashes:
        key += row
        key *= np.uint32(0x9E3779B1)
    return key


def _match_band_keys(
    window_keys: np.ndarray, section_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window and section indices of all pairs with equal band keys.

    A lookup table of 16-bit key prefixes filters out most windows before the binary search.
    """
    has_prefix = np.zeros(2**16, bool)
    has_prefix[section_keys >> 16] = True
    windows = np.flatnonzero(has_prefix.take(window_keys >> 16))
    order = np.argsort(section_keys)
    starts = np.searchsorted(section_keys[order], window_keys[windows])
    n_matches = (
        np.searchsorted(section_keys[order], window_keys[windows], side="right")
        - starts
    )
    return np.repeat(windows, n_matches), order[concat_ranges(starts, n_matches)]


def _densest_run(positions: list[int]) -> tuple[int, int]:
    """Return the first and last positions of the highest-scoring run of matched shingles.

    Matches raise the score and gaps lower it, which excludes isolated matches.
    """
    best, score, start = (0, 0, 0), 0, positions[0]
    for previous, position in pairwise([positions[0] - 1, *positions]):
        score -= position - previous - 1
        if score < 0:
            score, start = 0, position
        score += 2
        best = max(best, (score, start, position))
    return best[1:]


def _resolve_overlapping_matches(
    scored_matches: set[tuple[int, LicenseMatch]],
) -> list[LicenseMatch]:
    selected, covered = [], set()
    for _, match in sorted(scored_matches, key=lambda entry: (-entry[0], entry[1])):
        span = range(match.first_word, match.end_word)
        if 2 * len(covered.intersection(span)) < len(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected, key=lambda match: match.first_word)
