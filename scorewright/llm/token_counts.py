"""Greedy WordPiece token counts in linear time (LinMaxMatch; Song et al., 2021).

WordPiece matches the longest prefix of a word, then the longest continuation, and so on. The
vocabulary is stored in a trie. When a node has no edge for a character, its failure link points to
where matching resumes, and its pop count is the number of pieces completed along the way. Matching
never backtracks over the input or materializes the pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from scorewright.llm.ragged import segment_sums
from scorewright.llm.tables import with_struct_fields
from scorewright.llm.texts import apply_text_udf, to_struct_array
from scorewright.llm.words import tokenize_whitespace

CONTINUATION_PREFIX = "##"
WORD_START_PREFIX = "▁"

_WORD_START, _CONTINUATION, _NO_MATCH = 0, 1, -1
_PUNCTUATION = r"([[:punct:]\pP])|[\x{85}\pZ]"
_COUNTS_SCHEMA = "struct<n_words: long, n_tokens: long, n_unknown: long>"


class LongestMatchAutomaton:
    """A WordPiece vocabulary trie with failure links and pop counts."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self.failure = [_NO_MATCH] * len(self.edges)
        self.pops = [0] * len(self.edges)

        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _CONTINUATION, 1
                else:
                    self.failure[node], self.pops[node] = self._resume(
                        parent, character
                    )
                queue.append(node)

    def count(self, word: str) -> int:
        """Return a word's greedy piece count, or 0 if the vocabulary cannot tokenize it."""
        edges, node, total = self.edges, _WORD_START, 0
        for character in word:
            next_node = edges[node].get(character)
            if next_node is None:
                next_node, n_pops = self._resume(node, character)
                if next_node == _NO_MATCH:
                    return 0
                total += n_pops
            node = next_node
        while node > _CONTINUATION:
            total += self.pops[node]
            node = self.failure[node]
        return total if node == _CONTINUATION else 0

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the counts for :func:`count_tokens`, matching each distinct word once."""
        raw_words = tokenize_whitespace(texts)
        words = tokenize_whitespace(
            pc.replace_substring_regex(raw_words.distinct, _PUNCTUATION, r" \1 ")
        )
        distinct = words.distinct.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(map(self.count, distinct), np.int64, len(distinct))[
            words.codes
        ]

        def sum_per_text(per_word: np.ndarray) -> np.ndarray:
            return segment_sums(
                segment_sums(per_word, words.offsets)[raw_words.codes],
                raw_words.offsets,
            )

        return to_struct_array(
            n_words=sum_per_text(np.ones_like(piece_counts)),
            n_tokens=sum_per_text(np.maximum(piece_counts, 1)),
            n_unknown=sum_per_text(piece_counts == 0),
        )

    def _insert(self, piece: str) -> int:
        unprefixed = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if unprefixed == piece else _CONTINUATION
        for character in unprefixed:
            if character not in self.edges[node]:
                self.edges[node][character] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][character]
        return node

    def _resume(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until the character matches; return the next node and pop count."""
        n_pops = 0
        while True:
            n_pops += self.pops[node]
            node = self.failure[node]
            if node == _NO_MATCH:
                return _NO_MATCH, 0
            if character in self.edges[node]:
                return self.edges[node][character], n_pops


def count_tokens(
    docs: DataFrame, pieces: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Text is split on whitespace, each punctuation mark counts as a word, and case is preserved. A
    word that the vocabulary cannot tokenize counts as one unknown token. There is no maximum word
    length, and all three counts are 0 for null or empty text.
    """
    automaton = LongestMatchAutomaton(pieces)
    return with_struct_fields(
        docs, apply_text_udf(automaton.count_texts, _COUNTS_SCHEMA, text_col)
    )


def read_word_pieces(path: str) -> list[str]:
    """Read the pieces of a ``vocab.txt`` or SentencePiece ``.model`` in WordPiece notation."""
    if not str(path).endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    return [
        (
            piece[1:]
            if piece.startswith(WORD_START_PREFIX)
            else CONTINUATION_PREFIX + piece
        )
        for piece in pieces
        if piece != WORD_START_PREFIX and WORD_START_PREFIX not in piece[1:]
    ]
