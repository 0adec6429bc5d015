"""Tokenization and shingling for arrays of texts."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scorewright.llm.ragged import lengths_to_offsets, concat_ranges

_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: the distinct words, a code per token, and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Dictionary-encode a flat array of the words of all texts."""
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return hash_strings(self.distinct)

    def hashes(self) -> np.ndarray:
        """Return the hash of every token."""
        return self.distinct_hashes[self.codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles in text order, and per-text offsets.

        A text with fewer words yields one shingle of all its words; a text with no words yields none.
        """
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], size - 1), 0)
        n_windows = max(len(padded) - size + 1, 0)
        window_hashes = padded[:n_windows].copy()
        for position in range(1, size):
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes += padded[position : position + n_windows]
        counts = np.maximum(self.lengths - size + 1, self.lengths > 0)
        starts = self.offsets[:-1] + (size - 1) * np.arange(len(counts))
        return mix64(window_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(
            counts
        )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    raw_offsets = tokens.offsets.to_numpy()
    offsets = raw_offsets - np.searchsorted(np.flatnonzero(~is_word), raw_offsets)
    return Words.of(tokens.values.filter(is_word), offsets)


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then apply :func:`tokenize_whitespace`."""
    return tokenize_whitespace(pc.ascii_lower(texts))


def terms(texts: pa.Array) -> Words:
    """Split texts into alphanumeric terms, ignoring case, Unicode form and punctuation."""
    return tokenize_whitespace(
        pa.array([_normalize_text(text) for text in texts.to_pylist()], pa.string())
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _normalize_text(text: str) -> bytes:
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(
            " ", unicodedata.normalize("NFKC", text).casefold()
        )
    return text.encode().translate(_ASCII_NORMALIZATION_TABLE)
