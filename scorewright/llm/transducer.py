"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted as soon as the input prefix determines it. Words with the same suffix then often
have the same remaining output, and equivalent states are deduplicated, so words share suffixes as
well as prefixes. The result is a flat integer array that is used without deserialization:

    number of arcs, start state | arc keys | arc targets | arc output offsets | outputs

An arc's key is ``state * 257 + symbol``, where symbol 256 ends a word. Keys are sorted ascending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby, takewhile
from pathlib import Path

import numpy as np

from scorewright.llm.ragged import lengths_to_offsets, concat_ranges

CELL = np.dtype("<i8")

_END_SYMBOL = 256
_N_SYMBOLS = 257

type _Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_transducer(outputs: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile a mapping from words to token ids into a minimal transducer, as a flat array."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for symbol, group in groupby(entries, lambda entry: entry[0][depth]):
            child_entries = list(group)
            prefix = _common_prefix([ids for _, ids in child_entries])
            target = (
                0
                if symbol == _END_SYMBOL
                else build_state(child_entries, depth + 1, len(prefix))
            )
            arcs.append((symbol, target, prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    entries = sorted(
        ((*word, _END_SYMBOL), tuple(ids)) for word, ids in outputs.items()
    )
    start = build_state(entries, 0, 0)
    keys = [
        state * _N_SYMBOLS + arc[0] for arcs, state in states.items() for arc in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    arc_outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets([len(ids) for ids in arc_outputs])
    return np.fromiter(
        chain([len(keys), start], keys, targets, offsets, *arc_outputs), CELL
    )


class Transducer:
    """A transducer backed by views into the array from :func:`compile_transducer`."""

    def __init__(self, buffer: np.ndarray):
        n_arcs, self.start = buffer[:2]
        sections = np.split(buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self.keys, self.targets, self.output_offsets, self.outputs = sections

    @classmethod
    def mapped(cls, path: Path) -> Transducer:
        """Memory-map a compiled transducer, so that all processes on a machine share one copy."""
        return cls(np.asarray(np.memmap(path, CELL, "r")))

    def translate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Look up a batch of words; return a known-word mask, token ids and each id's word index.

        Each word's ids are in order, but interleaved with those of other words.
        """
        is_known = np.zeros(len(offsets) - 1, bool)
        active = np.arange(len(is_known) if len(self.keys) else 0)
        states = np.full(len(active), self.start)
        symbols = np.append(data, np.int16(_END_SYMBOL))
        words_by_step = [active[:0]]
        arcs_by_step = [active[:0]]
        depth = 0
        while len(active):
            positions = offsets[active] + depth
            has_ended = positions == offsets[active + 1]
            lookup_keys = states * _N_SYMBOLS + np.where(
                has_ended, _END_SYMBOL, symbols[positions]
            )
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            active = active[has_arc]
            arcs = arcs[has_arc]
            has_ended = has_ended[has_arc]
            words_by_step.append(active)
            arcs_by_step.append(arcs)
            is_known[active[has_ended]] = True
            active = active[~has_ended]
            states = self.targets[arcs[~has_ended]]
            depth = depth + 1

        word_indices = np.concatenate(words_by_step)
        arcs = np.concatenate(arcs_by_step)
        starts = self.output_offsets[arcs]
        n_ids = (self.output_offsets[arcs + 1] - starts) * is_known[word_indices]
        return (
            is_known,
            self.outputs[concat_ranges(starts, n_ids)],
            np.repeat(word_indices, n_ids),
        )


def _common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    pairs = zip(min(sequences), max(sequences))
    return tuple(
        first for first, _ in takewhile(lambda pair: pair[0] == pair[1], pairs)
    )
