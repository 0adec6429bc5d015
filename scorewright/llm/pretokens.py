"""Pre-tokenization for byte-level BPE: split texts into words that merges cannot cross.

A word is a run of letters, of digits or of other visible characters, with an optional leading
space; an English contraction such as ``'ll``; a run of remaining whitespace; or a special token.
Boundary detection is vectorized over all characters, which is several times faster than a regex.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewright.llm.ragged import lengths_to_offsets
from scorewright.llm.words import Words

# Suffixes that can follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _DIGIT, _SPACE, _OTHER = range(4)
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def byte_level_words(texts: pa.Array, special_tokens: Collection[str] = ()) -> Words:
    """Split each text into words. Concatenating the words reproduces the original text."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    segments_by_text = [special_pattern.split(text) for text in texts.to_pylist()]
    segments = list(chain.from_iterable(segments_by_text))
    segment_offsets = lengths_to_offsets([len(segment) for segment in segments])
    joined = "".join(segments)

    is_boundary = _find_word_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), segment_offsets
    )
    for segment, start in zip(segments, segment_offsets):
        if segment in special_tokens:
            is_boundary[start + 1 : start + len(segment)] = False
    boundaries = np.flatnonzero(is_boundary)

    data = joined.encode() + b"\0"
    byte_offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[
        boundaries
    ]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    text_offsets = segment_offsets[
        lengths_to_offsets([len(parts) for parts in segments_by_text])
    ]
    return Words.of(words, np.searchsorted(boundaries, text_offsets))


def _find_word_boundaries(
    code_points: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word boundaries. Words never cross ``segment_offsets``."""
    char_classes = _classify_code_points(code_points)
    is_segment_boundary = np.zeros(len(code_points) + 1, bool)
    is_segment_boundary[segment_offsets] = True
    is_boundary = is_segment_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.concatenate(
        [np.arange(128), np.unique(code_points[code_points > 127])]
    )
    characters = pa.array([chr(code_point) for code_point in alphabet])
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITE_SPACE),
    )
    lookup = np.zeros(alphabet.max() + 1, np.uint8)
    lookup[alphabet] = np.select(
        list(map(np.asarray, masks)), [_LETTER, _DIGIT, _SPACE], _OTHER
    )
    return lookup[code_points]
