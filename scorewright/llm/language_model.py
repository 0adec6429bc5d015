"""Score texts with a log-bilinear language model trained on the corpus itself.

A text's tokens are its lowercased words plus an end token. Because the vocabulary is unbounded, the
model is class-factored: the most frequent tokens get dedicated classes, and the rest are assigned
to shared classes by prefix. The network predicts the next class from the preceding ones, and exact
smoothed counts distribute a class's probability over its words and one unknown word. Probabilities
therefore sum to 1 over the whole vocabulary in every context.

Training sees every training token once. Tasks train on their partitions from the same starting
parameters, and the results are averaged. This runs in three rounds: on a small fraction of the
corpus, a larger one, and the remainder. Only the counts of frequent words are sent to the tasks.
Other words are joined to the count table; in the corpus that was counted, none of them is frequent
enough to be a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from scorewright.llm import log_bilinear
from scorewright.llm.log_bilinear import ModelShape
from scorewright.llm.ragged import segment_sums, list_array, lengths_to_offsets
from scorewright.llm.tables import materialize, with_struct_fields
from scorewright.llm.texts import (
    apply_text_udf,
    to_struct_array,
    iter_text_chunks,
    sanitize_text,
)
from scorewright.llm.word_counts import count_words, collect_top_words
from scorewright.llm.words import Words, hash_strings, tokenize_lowercase
from scorewright.operators.reduction import reduce_partitions

# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = "\n"
SMOOTHING = 0.1
CLASS_AFFIX_LENGTH = 2

# Training texts are hashed into 64 shards; parameters are averaged at these shard boundaries.
AVERAGING_POINTS = (0, 1, 8, 64)

_PARTIAL_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_known: long, log_counts: double, log_class_shares: double,"
    " rare_words: array<string>>"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size settings: dedicated and shared classes, context length and embedding dimensions.

    ``inlined_words`` is the number of word counts sent to each task; it does not affect scores.
    """

    own_classes: int = 256
    shared_classes: int = 256
    context: int = 3
    dimensions: int = 16
    inlined_words: int = 2**17


@dataclass(frozen=True)
class TokenClasses:
    """The tokens with a dedicated class, and the number of classes shared by all other tokens."""

    own: pa.Array
    n_shared: int

    def __len__(self) -> int:
        return len(self.own) + self.n_shared

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class id of each word."""
        prefixes = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words, 0, CLASS_AFFIX_LENGTH)
        )
        shared_ids = (hash_strings(prefixes.dictionary) % self.n_shared).astype(
            np.int64
        )
        dedicated_ids = pc.index_in(words, self.own).fill_null(-1).to_numpy()
        return np.where(
            dedicated_ids >= 0,
            dedicated_ids,
            len(self.own) + shared_ids[prefixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class Network:
    """Model state sent to tasks: classes, their smoothed sizes, parameters and top word counts."""

    classes: TokenClasses
    class_sizes: np.ndarray
    shape: ModelShape
    parameters: np.ndarray
    frequent: pa.Table

    def partial_scores(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's partial score sums and the rare words that need a count lookup."""
        words = tokens(texts)
        classes = self.classes.of(words.distinct)[words.codes]
        contexts = self.shape.contexts(classes, words.offsets)
        log_probs = log_bilinear.log_probabilities(
            self.shape, self.parameters, contexts, classes
        )
        log_class_shares = (
            log_probs / math.log(10) - np.log10(self.class_sizes)[classes]
        )

        frequent_indices = pc.index_in(words.distinct, self.frequent["word"])
        counts = (
            self.frequent["n_training"]
            .take(frequent_indices)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        log_counts = np.log10(np.maximum(counts, 0) + SMOOTHING)
        n_rare = segment_sums(counts < 0, words.offsets)
        return to_struct_array(
            n_tokens=words.lengths,
            n_known=segment_sums(counts > 0, words.offsets),
            log_counts=np.add.reduceat(log_counts, words.offsets[:-1]),
            log_class_shares=np.add.reduceat(log_class_shares, words.offsets[:-1]),
            rare_words=list_array(
                lengths_to_offsets(n_rare), words.distinct.take(words.codes[counts < 0])
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and a materialized table of ``n_training`` counts per ``word``."""

    network: Network
    counts: DataFrame
    train_tokens: int
    vocabulary_size: int

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score each document.

        Returns each row's id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and
        ``perplexity``. ``score`` is the text's log10 probability under this model, and
        ``base_score`` under the smoothed unigram model. A null or empty text is scored as just the
        end token.
        """
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        sums = with_struct_fields(
            texts,
            apply_text_udf(self.network.partial_scores, _PARTIAL_SCORES_SCHEMA, "text"),
        )
        with_row_ids = sums.drop("text").withColumn(
            "row", monotonically_increasing_id()
        )
        partial_scores = materialize(with_row_ids, "partial-scores")

        log_count_gain = log10(col("n_training") + SMOOTHING) - math.log10(SMOOTHING)
        rare_word_scores = (
            partial_scores.select("row", explode("rare_words").alias("word"))
            .join(self.counts.where("n_training > 0"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare_known"),
                F.sum(log_count_gain).alias("rare_gain"),
            )
        )
        log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.vocabulary_size + 1)
        )
        score = log_counts + col("log_class_shares")
        return partial_scores.join(rare_word_scores, "row", "left").select(
            col("id").alias(id_col),
            "n_tokens",
            (col("n_known") + coalesce("n_rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )


def train_language_model(
    docs: DataFrame,
    is_training: Column | None = None,
    text_col: str = "text",
    size: LanguageModelConfig = LanguageModelConfig(),
) -> LanguageModel:
    """Train on the rows where ``is_training`` is true (all by default), without deduplicating.

    If there are no training rows, every token is unknown and all classes are equally likely.
    """
    is_training = lit(True) if is_training is None else is_training
    counts = materialize(
        count_words(docs, tokens, text_col, n_training=is_training), "token-counts"
    )
    vocabulary = counts.where("n_training > 0").select(
        "word", col("n_training").alias("count")
    )
    top_words = collect_top_words(vocabulary, size.own_classes)["word"].combine_chunks()
    classes = TokenClasses(top_words.cast(pa.string()), size.shared_classes)

    n_tokens, n_words = _class_totals(vocabulary, classes)
    has_unknown = np.arange(len(classes)) >= len(top_words)
    class_sizes = n_tokens + SMOOTHING * (n_words + has_unknown)
    shape = ModelShape(len(classes), size.context, size.dimensions)
    texts = docs.where(is_training).select(sanitize_text(text_col).alias("text"))
    parameters = _train(texts, classes, shape, class_sizes / class_sizes.sum())
    frequent_counts = collect_top_words(counts, size.inlined_words).combine_chunks()
    network = Network(classes, class_sizes, shape, parameters, frequent_counts)
    return LanguageModel(network, counts, int(n_tokens.sum()), int(n_words.sum()))


def tokens(texts: pa.Array) -> Words:
    """Tokenize each text into lowercased words and append the end token."""
    words = tokenize_lowercase(texts)
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def _class_totals(vocabulary: DataFrame, classes: TokenClasses) -> np.ndarray:
    """Return the token count and distinct word count of each class."""
    class_id = apply_text_udf(lambda words: pa.array(classes.of(words)), "long", "word")
    by_class = (
        vocabulary.withColumn("class", class_id)
        .groupBy("class")
        .agg(F.sum("count"), count("*"))
    )
    totals = np.zeros((2, len(classes)), np.int64)
    for token_class, *sums in by_class.collect():
        totals[:, token_class] = sums
    return totals


def _train(
    texts: DataFrame, classes: TokenClasses, shape: ModelShape, unigram: np.ndarray
) -> np.ndarray:
    parameters = shape.initial_parameters(unigram)
    state = np.stack([parameters, np.zeros_like(parameters)])
    shard_id = pmod(xxhash64("text"), lit(AVERAGING_POINTS[-1]))
    for start, end in pairwise(AVERAGING_POINTS):
        round_texts = texts.where(shard_id.between(start, end - 1))
        state = _train_averaged_epoch(
            round_texts, classes, shape, unigram, state, seed=start
        )
    return state[0]


def _train_averaged_epoch(
    texts: DataFrame,
    classes: TokenClasses,
    shape: ModelShape,
    unigram: np.ndarray,
    initial_state: np.ndarray,
    seed: int,
) -> np.ndarray:
    """Train on each partition from ``initial_state`` and return the token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        state, n_tokens = initial_state.copy(), 0
        for chunk in iter_text_chunks(batches):
            words = tokens(chunk["text"])
            targets = classes.of(words.distinct)[words.codes]
            contexts = shape.contexts(targets, words.offsets)
            log_bilinear.train(shape, state, contexts, targets, unigram, rng)
            n_tokens += len(targets)
        return n_tokens * np.append(state, np.float64(1))

    weighted_sums = reduce_partitions(texts, train_partition, 2 * initial_state.nbytes)
    if weighted_sums is None or not weighted_sums[-1]:
        return initial_state
    return (
        (weighted_sums[:-1] / weighted_sums[-1])
        .reshape(initial_state.shape)
        .astype(initial_state.dtype)
    )
