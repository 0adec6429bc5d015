"""Byte-level BPE encoding and decoding with a transducer lexicon of the corpus's frequent words.

Frequent words are encoded once and compiled into a minimal transducer, which Spark distributes to
every executor for tasks to memory-map. Other words fall back to exact BPE merging. The lexicon
therefore only affects performance: any text gets the ids that the vocabulary defines.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from scorewright import filesystem
from scorewright.llm.byte_vocabulary import ByteVocabulary
from scorewright.llm.pretokens import byte_level_words
from scorewright.llm.ragged import (
    list_array,
    lengths_to_offsets,
    slice_by_size,
    string_bytes,
)
from scorewright.llm.tables import materialize
from scorewright.llm.texts import apply_text_udf
from scorewright.llm.transducer import Transducer, compile_transducer
from scorewright.llm.word_counts import count_words, collect_top_words

MAX_LEXICON_WORDS = 2**16
IDS_PER_CHUNK = 2**20


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder backed by a vocabulary and a lexicon file distributed to the executors."""

    vocabulary: ByteVocabulary
    lexicon_file: str

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as an ``array<int>`` of token ids; null or empty text gives an empty array.

        No special tokens are added, but any that appear in the text are mapped to their ids.
        """
        return apply_text_udf(self._encode_texts, "array<int>", text)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        lexicon = Transducer.mapped(_resolve_spark_file(self.lexicon_file))
        return encode_texts(texts, self.vocabulary, lexicon)


def build_encoder(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    text_col: str = "text",
    lexicon_words: int = MAX_LEXICON_WORDS,
) -> Encoder:
    """Build an encoder and distribute its lexicon of the most frequent words to the executors."""
    spark = docs.sparkSession
    pretokenize = partial(byte_level_words, special_tokens=vocabulary.special_ids)
    counts = materialize(
        count_words(docs, pretokenize, text_col).where("count > 1"), "word-counts"
    )
    top_words = collect_top_words(counts, lexicon_words)["word"].to_pylist()

    filename = f"lexicon-{uuid.uuid4().hex}.bin"
    path = filesystem.join(filesystem.create_scratch_dir(spark, "lexicon"), filename)
    lexicon_data = compile_lexicon(top_words, vocabulary)
    spark.sparkContext.addFile(
        filesystem.write_bytes(spark, path, lexicon_data.tobytes())
    )
    return Encoder(vocabulary, filename)


def decode(vocabulary: ByteVocabulary, ids: Column | str = "ids") -> Column:
    """Decode a column of token id arrays to text using :meth:`ByteVocabulary.decode`."""

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vocabulary.decode(chunk) for chunk in chunk_token_ids(id_lists)]
        )

    return decode_ids(ids)


def chunk_token_ids(id_lists: pa.ListArray) -> list[pa.ListArray]:
    """Split a batch of token id lists into chunks of bounded size."""
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return [id_lists[row_slice] for row_slice in slice_by_size(lengths, IDS_PER_CHUNK)]


def compile_lexicon(words: list[str], vocabulary: ByteVocabulary) -> np.ndarray:
    """Compile a transducer array that maps the words and special tokens to their token ids."""
    data, offsets = string_bytes(pa.array(words, pa.string()))
    merged = _group_ids_by_word(
        *vocabulary.merge(data, offsets[:-1], np.diff(offsets)), len(words)
    )
    ids_by_word = dict(zip(words, merged.to_pylist()))
    ids_by_word |= {
        token: [token_id] for token, token_id in vocabulary.special_ids.items()
    }
    return compile_transducer({word.encode(): ids for word, ids in ids_by_word.items()})


def encode_texts(
    texts: pa.Array, vocabulary: ByteVocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Return the token ids of each text, looking up or merging each distinct word only once."""
    words = byte_level_words(texts, vocabulary.special_ids)
    data, offsets = string_bytes(words.distinct)
    is_hit, hit_ids, hit_word_idx = lexicon.translate(data, offsets)
    misses = np.flatnonzero(~is_hit)
    merged_ids, merged_word_idx = vocabulary.merge(
        data, offsets[misses], np.diff(offsets)[misses]
    )

    ids = np.concatenate([hit_ids, merged_ids])
    word_idx = np.concatenate([hit_word_idx, misses[merged_word_idx]])
    encoded_words = _group_ids_by_word(ids, word_idx, len(is_hit)).take(words.codes)
    return list_array(
        encoded_words.offsets.to_numpy()[words.offsets], encoded_words.values
    )


def _resolve_spark_file(name: str) -> Path:
    """Locate an added file. With artifact isolation, SparkFiles looks one directory too deep."""
    path = Path(SparkFiles.get(name))
    return path if path.exists() else path.parents[1] / name


def _group_ids_by_word(
    ids: np.ndarray, word_idx: np.ndarray, n_words: int
) -> pa.ListArray:
    grouped_ids = ids[np.argsort(word_idx, kind="stable")].astype(np.int32)
    return list_array(
        lengths_to_offsets(np.bincount(word_idx, minlength=n_words)), grouped_ids
    )
