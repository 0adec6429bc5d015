"""Byte-level BPE vocabulary with exact merging and decoding."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from scorewright.llm.ragged import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    string_bytes,
)

# Vocabulary files map these bytes to themselves and all others to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class ByteVocabulary:
    """Token bytes indexed by id, and merge rules as (left, right, merged) ids in rank order."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> ByteVocabulary:
        """Read a ``tokenizer.json``. One that is not plain byte-level BPE is refused."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer"
            )
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_map = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 256)
        )

        vocab = config["model"]["vocab"]
        raw_merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        )
        rows = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        merges = np.array(rows, np.int64).reshape(-1, 3)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: token.translate(byte_map).encode("latin-1") for token, i in vocab.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )
        if not _merges_are_ordered(merges, len(tokens)):
            raise ValueError(f"{path} has a merge that uses the result of a later one")
        byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(byte_map, key=byte_map.get)]
        )
        return cls(tokens, byte_ids, merges, special_ids)

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple:
        """Encode a batch of words, returning the token ids and the word index of each token.

        No merge can join two bytes that are never adjacent in a token, so words are first split
        into segments at those boundaries. This keeps the iteration count low for very long words.
        """
        word_bytes = data[concat_ranges(starts, lengths)]
        word_idx = parent_indices(lengths)
        is_boundary = run_start_mask(word_idx)
        is_boundary[1:] |= ~self._are_neighbours[word_bytes[:-1], word_bytes[1:]]
        ids, segments = self._merged(
            self.byte_ids[word_bytes], np.cumsum(is_boundary) - 1
        )
        order = np.argsort(segments, kind="stable")
        return ids[order], word_idx[is_boundary][segments[order]]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text; a null list gives null.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        known = pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            list_array(offsets, self.tokens.take(known).fill_null(b"")), b""
        )
        texts = [data.decode(errors="replace") for data in joined.to_pylist()]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self.merges[:, 0] * len(self.tokens) + self.merges[:, 1])

    @cached_property
    def _are_neighbours(self) -> np.ndarray:
        data, offsets = string_bytes(self.tokens)
        pair_starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        adjacency = np.zeros((256, 256), bool)
        adjacency[data[pair_starts], data[pair_starts + 1]] = True
        return adjacency

    def _merged(
        self, ids: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge all occurrences of the lowest-ranked pair in each segment."""
        ranks = self._ranks_at(np.arange(len(ids)), ids, segments)
        final_ids = [ids[:0]]
        final_segments = [segments[:0]]
        while len(ids):
            starts = np.flatnonzero(run_start_mask(segments))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks < len(self.merges)
            final_ids.append(ids[~is_active])
            final_segments.append(segments[~is_active])

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[merge_idx] = self.merges[ranks[merge_idx], 2]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            segments = segments[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks_at(stale_idx, ids, segments)
        return np.concatenate(final_ids), np.concatenate(final_segments)

    def _ranks_at(
        self, positions: np.ndarray, ids: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the pair starting at each position; ``len(merges)`` if unmergeable."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        ranks = self._pairs.get_indexer(
            ids[positions] * len(self.tokens) + ids[next_positions]
        )
        is_pair = (next_positions > positions) & (
            segments[next_positions] == segments[positions]
        )
        return np.where(is_pair & (ranks >= 0), ranks, len(self.merges))


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of overlapping pairs, such as those in ``aaaa``."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]


def _merges_are_ordered(merges: np.ndarray, n_tokens: int) -> bool:
    token_ranks = np.full(n_tokens, -1)
    np.maximum.at(token_ranks, merges[:, 2], np.arange(len(merges)))
    return bool(
        np.all(token_ranks[merges[:, :2]] < np.arange(len(merges))[:, np.newaxis])
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[name] for token in config["added_tokens"] for name in _TOKEN_OPTIONS
        )
    )
