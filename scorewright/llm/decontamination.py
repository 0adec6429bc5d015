"""Detect benchmark contamination in training documents, including paraphrased items.

1. Compute term weights from the windows of all documents.
2. Fit a latent space with a randomized SVD of the item sections and document windows. Power
   iterations run on the sections only; one pass then multiplies the result by the full matrix.
3. Project every document window and compare it with all sections by cosine similarity.
4. Verify each candidate using the word-level longest common subsequence (LCS) and the answer.

Documents are never shuffled. The benchmark is searched in blocks of bounded size, each with its own
latent space. Several blocks share a pass over the corpus, and only those are in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from scorewright.frames import unique_column_name
from scorewright.llm import latent
from scorewright.llm.latent import SECTION_WORDS, WINDOW_WORDS, Passages
from scorewright.llm.ragged import list_array, lengths_to_offsets
from scorewright.llm.tables import row_key, materialize
from scorewright.llm.texts import (
    apply_text_udf,
    to_struct_array,
    iter_text_chunks,
    sanitize_text,
)
from scorewright.llm.words import Words, terms
from scorewright.operators.lookup import lookup_join
from scorewright.operators.reduction import reduce_partitions

# Longer items are compared in excerpts of this many words, so partial leaks are detected too.
EXCERPT_WORDS = 64
# Max words between a match and its answer, and the trailing words used when an item has no answer.
MAX_ANSWER_DISTANCE = 64
TRAILING_WORDS = 4

_SCORES_PER_MATMUL = 2**18
_PAIRS_PER_BATCH = 2**12
_EVIDENCE_FIELDS = {
    "cosine": ("double", np.float64),
    "lcs_share": ("double", np.float64),
    "answer_found": ("boolean", np.bool_),
    "first_word": ("long", np.int64),
    "end_word": ("long", np.int64),
}


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Leak detection thresholds and search index sizes.

    A window is a candidate if its cosine similarity to a section is at least ``min_cosine``. An
    item has leaked if ``min_lcs_share`` of its words appear there in order, or if
    ``min_lcs_share_with_answer`` of them appear along with its answer. Items shorter than
    ``min_item_words`` words are skipped because they would match by chance.

    Each latent space has ``rank`` dimensions and is fitted on a block of about ``block_bytes`` of
    items and answers, plus every window of the corpus. One pass over the corpus fits or searches
    ``blocks_per_pass`` blocks, each of which uses tens of megabytes per task.
    """

    min_cosine: float = 0.25
    min_lcs_share: float = 0.75
    min_lcs_share_with_answer: float = 0.6
    min_item_words: int = 6
    rank: int = 128
    block_bytes: int = 2**20
    blocks_per_pass: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Return one row per document and leaked benchmark ``item_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each row describes the best match:
    ``cosine``, ``lcs_share``, ``answer_found``, and the compared span from ``first_word`` to
    ``end_word``. Matching ignores case, whitespace and punctuation. If an item has no answer, its
    trailing words are used instead. Null and empty texts never match, and duplicate items or
    documents are reported once.
    """
    leaks = _compute_leaks(docs, benchmark, rules, id_col, text_col, answer_col)
    return leaks.select(col("key.id").alias(id_col), "item_id", *_EVIDENCE_FIELDS)


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Append ``contaminated``, ``n_leaked_items`` and the maximum ``lcs_share`` (0 if clean)."""
    key_col = unique_column_name("key", docs)
    summary_col = unique_column_name("found", docs)
    summary = struct(count("*").alias("n_items"), F.max("lcs_share").alias("lcs_share"))
    leaks = _compute_leaks(docs, benchmark, rules, id_col, text_col, answer_col)
    leaks_by_doc = materialize(
        leaks.groupBy(col("key").alias(key_col)).agg(summary.alias(summary_col)),
        "leaked",
    )
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    flags = {
        "contaminated": col(summary_col).isNotNull(),
        "n_leaked_items": coalesce(col(summary_col)["n_items"], lit(0)),
        "lcs_share": coalesce(col(summary_col)["lcs_share"], lit(0.0)),
    }
    joined = lookup_join(
        keyed_docs, leaks_by_doc, [key_col], spark_partition_id(), "left"
    )
    return joined.withColumns(flags).drop(key_col, summary_col)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, leaving the rest unchanged."""
    key_col = unique_column_name("key", docs)
    leaks = _compute_leaks(docs, benchmark, rules, id_col, text_col, answer_col)
    leaked_keys = materialize(
        leaks.select(col("key").alias(key_col)).distinct(), "leaked"
    )
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    return lookup_join(
        keyed_docs, leaked_keys, [key_col], spark_partition_id(), "left_anti"
    ).drop(key_col)


def common_subsequence_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-parallel method (2004)."""
    position_masks: dict = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = unmatched = (1 << len(first)) - 1
    for word in second:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(first) - unmatched.bit_count()


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakDetectionConfig,
    id_col: str,
    text_col: str,
    answer_col: str | None,
) -> DataFrame:
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    answer = sanitize_text(answer_col or lit(""))
    items = benchmark.select(
        "item_id", sanitize_text("text").alias("text"), answer.alias("answer")
    )
    idf, n_windows = latent.compute_idf(texts.select("text"))

    evidence_schema = ", ".join(
        f"{name}: {sql_type}" for name, (sql_type, _) in _EVIDENCE_FIELDS.items()
    )
    leak_type = (
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, {evidence_schema}>>"
    )
    item_bytes = octet_length("text") + octet_length("answer")
    n_blocks = 1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // rules.block_bytes

    def load_block(block_id: int) -> _BenchmarkBlock:
        block = items.where(pmod(xxhash64("*"), lit(n_blocks)) == block_id).distinct()
        return _BenchmarkBlock(block.toArrow(), idf, rules)

    def search_corpus(block_ids: Sequence[int]) -> DataFrame:
        blocks = [load_block(block_id) for block_id in block_ids]
        bases = _fit_bases(blocks, texts.select("text"), idf, n_windows, rules.rank)
        search_indexes = [
            _BlockSearchIndex(block, basis, rules)
            for block, basis in zip(blocks, bases)
        ]
        search_fn = partial(_search_texts, search_indexes, idf)
        leaks = texts.select(
            "key", apply_text_udf(search_fn, leak_type, "text").alias("leaks")
        )
        return materialize(leaks.select("key", inline("leaks")).distinct(), "leaks")

    leaks_per_pass = map(search_corpus, batched(range(n_blocks), rules.blocks_per_pass))
    return reduce(DataFrame.union, leaks_per_pass).distinct()


def _fit_bases(
    blocks: Sequence[_BenchmarkBlock],
    texts: DataFrame,
    idf: np.ndarray,
    n_windows: int,
    rank: int,
) -> Iterator[np.ndarray]:
    """Yield singular vectors over each block's terms, fitted on its sections and all text windows.

    The total weight of the windows is capped at that of the sections. All blocks share one pass
    over the windows.
    """
    probes = [block.probe(texts.sparkSession, rank) for block in blocks]
    column_indexes = [block.columns for block in blocks]

    def sketch_windows(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        sketches = [np.zeros(probe.shape) for probe in probes]
        for chunk in iter_text_chunks(batches):
            windows = Passages.windows(terms(chunk["text"]))
            weights = windows.tf_idf(idf)
            for sketch, column_index, probe in zip(sketches, column_indexes, probes):
                sketch += latent.compute_sketch(
                    column_index.take(windows.buckets), weights, probe
                )
        return sketches

    n_bytes = 8 * sum(probe.size for probe in probes)
    window_sketches = reduce_partitions(
        texts, sketch_windows, n_bytes, lambda *partials: [*map(np.add, *partials)]
    )
    for block, probe, window_sketch in zip(
        blocks, probes, window_sketches or sketch_windows(iter(()))
    ):
        n_sections = len(block.weights)
        section_sketch = latent.compute_sketch(
            block.columns[block.sections.buckets], block.weights, probe
        )
        combined_sketch = section_sketch + window_sketch * (
            n_sections / max(n_windows, n_sections, 1)
        )
        basis = latent.basis_from_sketch(probe, combined_sketch, rank)
        basis[0] = 0
        yield np.ascontiguousarray(basis, np.float32)


def _search_texts(
    searches: Sequence[_BlockSearchIndex], idf: np.ndarray, texts: pa.Array
) -> pa.ListArray:
    """Return the leaked items for each text, reusing its windows and weights across blocks."""
    words = terms(texts)
    windows = Passages.windows(words)
    weights = windows.tf_idf(idf)
    text_indices, leaks = zip(
        *(index.leaks(words, windows, weights) for index in searches)
    )
    text_indices = np.concatenate(text_indices)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return list_array(
        offsets, pa.concat_arrays(leaks).take(np.argsort(text_indices, kind="stable"))
    )


class _BenchmarkBlock:
    """A block of benchmark items, with their sections as TF-IDF vectors over the block's terms."""

    def __init__(self, items: pa.Table, idf: np.ndarray, rules: LeakDetectionConfig):
        items = items.sort_by("text")
        self.table = items.filter(terms(items["text"]).lengths >= rules.min_item_words)
        self.words = terms(self.table["text"])
        self.sections = Passages.sections(self.words)
        self.weights = self.sections.tf_idf(idf)
        self.columns = latent.build_column_index(latent.term_buckets(self.words))

    def probe(self, spark: SparkSession, rank: int) -> np.ndarray:
        """Return the leading right singular vectors of the sections, with oversampling."""
        if not len(self.weights):
            return np.zeros((1, 1), np.float32)
        rows = latent.to_sparse_batch(self.columns[self.sections.buckets], self.weights)
        matrix = spark.createDataFrame(
            pa.table(rows), "indices array<int>, values array<double>"
        )
        width = int(self.columns.max()) + 1
        _, probe = latent.randomized_svd(matrix, width, rank + latent.SVD_OVERSAMPLES)
        probe[0] = 0
        return np.ascontiguousarray(probe, np.float32)


class _BlockSearchIndex:
    """A latent-space search index for one benchmark block, serialized to the executors."""

    def __init__(
        self, block: _BenchmarkBlock, basis: np.ndarray, rules: LeakDetectionConfig
    ):
        self.rules, self.basis = rules, basis
        self.item_ids = block.table["item_id"].combine_chunks()
        self.item_words = _word_hash_lists(block.words)
        self.answers = _word_hash_lists(terms(block.table["answer"]))
        self.sections = block.sections
        self.section_weights = block.weights
        self.columns = block.columns

        # Divide each projected section by its squared norm so that dot products with unit-length
        # windows are on a cosine scale, where a section scores 1 against itself.
        projected = latent.project(
            self.columns[self.sections.buckets], self.section_weights, self.basis
        )
        self.queries = (
            projected / np.maximum(np.sum(projected**2, axis=1, keepdims=True), 1e-12)
        ).T.copy()

    def leaks(
        self, words: Words, windows: Passages, weights: np.ndarray
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Return the text index and evidence for each leak of this block's items."""
        rules, hashes = self.rules, words.hashes()
        best_matches: dict[tuple[int, int], tuple] = {}
        for window_idx, section_idx, cosine in self._candidates(windows, weights):
            text_idx = windows.texts[window_idx]
            item_idx = self.sections.texts[section_idx]
            text_words = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            lcs_share, answer_found, *span = self._compare(
                text_words, windows.starts[window_idx], section_idx
            )
            if lcs_share >= (
                rules.min_lcs_share_with_answer if answer_found else rules.min_lcs_share
            ):
                match = (lcs_share, answer_found, cosine, *span)
                best_matches[text_idx, item_idx] = max(
                    match, best_matches.get((text_idx, item_idx), match)
                )

        match_rows = np.array(
            [(*pair, *best_matches[pair]) for pair in sorted(best_matches)]
        ).reshape(-1, 7)
        text_idx, item_idx, lcs_share, answer_found, cosine, start, end = match_rows.T
        columns = zip(
            _EVIDENCE_FIELDS.items(), (cosine, lcs_share, answer_found, start, end)
        )
        evidence = {
            name: values.astype(dtype) for (name, (_, dtype)), values in columns
        }
        leaks = to_struct_array(
            item_id=self.item_ids.take(item_idx.astype(np.int64)), **evidence
        )
        return text_idx.astype(np.int64), leaks

    def _close_pairs(self, windows: Passages, weights: np.ndarray) -> Iterator[tuple]:
        """Yield bounded batches of window-section pairs that are similar in the latent space."""
        projected = latent.project(
            self.columns.take(windows.buckets), weights, self.basis
        )
        n_sections = self.queries.shape[1]
        step = max(1, _SCORES_PER_MATMUL // max(n_sections, 1))
        for start in range(0, len(projected), step):
            is_close = (
                projected[start : start + step] @ self.queries >= self.rules.min_cosine
            )
            pairs = start * n_sections + np.flatnonzero(is_close)
            for offset in range(0, len(pairs), _PAIRS_PER_BATCH):
                yield np.divmod(pairs[offset : offset + _PAIRS_PER_BATCH], n_sections)

    def _candidates(
        self, windows: Passages, weights: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (window, section, cosine) for close pairs whose exact cosine also qualifies."""
        for rows, sections in self._close_pairs(windows, weights):
            is_shared = (
                windows.buckets[rows, :, None]
                == self.sections.buckets[sections, None, :]
            )
            shared_weights = np.einsum(
                "cws,cs->cw", is_shared, self.section_weights[sections]
            )
            cosines = np.sum(shared_weights * weights[rows], axis=1)
            is_candidate = cosines >= self.rules.min_cosine
            yield from zip(
                rows[is_candidate],
                sections[is_candidate],
                cosines[is_candidate].tolist(),
            )

    def _compare(self, words: np.ndarray, window_start: int, section_idx: int) -> tuple:
        """Return an item's LCS share near a window, whether its answer was found, and the span."""
        item_idx = self.sections.texts[section_idx]
        section_start = self.sections.starts[section_idx]
        item_words = self.item_words[item_idx]
        excerpt_start = max(
            0,
            min(
                section_start - (EXCERPT_WORDS - SECTION_WORDS) // 2,
                len(item_words) - EXCERPT_WORDS,
            ),
        )
        excerpt = item_words[excerpt_start : excerpt_start + EXCERPT_WORDS]
        # Widen the span to allow for a paraphrase up to 50% longer than the original.
        n_before = section_start - excerpt_start + SECTION_WORDS // 2
        n_after = len(excerpt) - (section_start - excerpt_start)
        start = max(0, window_start - 3 * n_before // 2)
        end = min(len(words), window_start + WINDOW_WORDS + 3 * n_after // 2)
        lcs_share = common_subsequence_length(excerpt, words[start:end].tolist()) / len(
            excerpt
        )
        answer = self.answers[item_idx] or item_words[-TRAILING_WORDS:]
        nearby_words = words[start : end + MAX_ANSWER_DISTANCE + len(answer)]
        return (
            lcs_share,
            np.array(answer, np.uint64).tobytes() in nearby_words.tobytes(),
            start,
            end,
        )


def _word_hash_lists(words: Words) -> list[list[int]]:
    return list_array(words.offsets, words.hashes()).to_pylist()
