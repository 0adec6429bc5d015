"""Queries that apply each text operator to a full table in a data directory.

``documents``  ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
``benchmark``  ``item_id`` and ``text`` of evaluation items
``labels``     ``doc_id`` and 0/1 ``quality`` and ``toxic`` labels for a subset of documents
``pages``      ``page_id``, ``url`` and ``html``

Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    size,
)

from scorewright import Run
from scorewright.llm import bpe, warc
from scorewright.llm.byte_vocabulary import ByteVocabulary
from scorewright.llm.decontamination import flag_leaks
from scorewright.llm.jaccard_join import cluster_near_duplicates
from scorewright.llm.language_model import train_language_model
from scorewright.llm.licenses import scan_licenses
from scorewright.llm.quality import evaluate_quality
from scorewright.llm.sharding import assign_shards, shard_for_key
from scorewright.llm.tables import with_struct_fields
from scorewright.llm.texts import (
    configure_arrow_batch_size,
    to_struct_array,
    sanitize_text,
)
from scorewright.llm.token_counts import count_tokens, read_word_pieces
from scorewright.llm.toxicity import ToxicityModel, fit_toxicity
from scorewright.sources.catalog import read_table

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
N_SHARDS = 8
HOLDOUT_MODULUS = 10


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with how many items match and how closely."""
    flagged = flag_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.drop("text")


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text.

    Token ids are hashed as little-endian unsigned 32-bit integers, and the decoded text as UTF-8.
    """
    docs = _read_texts(spark, data_dir)
    vocabulary = load_bpe_vocabulary(tokenizer_dir)
    token_ids = bpe.build_encoder(docs, vocabulary).encode("text")
    return with_struct_fields(docs, _compute_digests(token_ids, vocabulary)).drop(
        "text"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the match positions."""
    matches = col("license_matches")
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        size(matches).alias("n_matches"),
        array_join(array_sort(array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        matches,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split."""
    docs = _read_texts(spark, data_dir)
    hash_bucket = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS
    held_out = hash_bucket.eqNullSafe(0)
    model = train_language_model(docs, ~held_out)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back each record's metadata."""
    run = Run(spark, "archived_pages")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), run.path("streams")
    )
    report = warc.normalize_archives(
        archives, run.path("archives"), warc.find_revisits(archives)
    )
    if failure := report.where("error is not null").first():
        raise OSError(f"{failure.archive} did not read back: {failure.error}")
    records = warc.fetch_records(warc.read_index(spark, run.path("archives")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line and word counts, and verdict."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.withColumn("n_removed_lines", size("removed_lines")).drop(
        "removed_lines"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return (
        train_toxicity_model(spark, data_dir)
        .grade(_read_texts(spark, data_dir))
        .drop("text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, keyed by id, and its shard after adding one shard.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator.
    """
    text_bytes = sanitize_text("text").cast("binary")
    sizes = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(sizes, N_SHARDS, key_col="doc_id", id_col="doc_id")
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", N_SHARDS + 1))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    pieces = read_word_pieces(_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return count_tokens(_read_texts(spark, data_dir), pieces).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the ``labels`` table, graded 0 (non-toxic), 1 (toxic) or 2 (toxic, low quality)."""
    is_low_quality = col("quality").eqNullSafe(0).cast("int")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "grade", col("toxic") * (1 + is_low_quality)
    )
    return fit_toxicity(_read_texts(spark, data_dir), labels)


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> ByteVocabulary:
    """Load the byte-level BPE vocabulary used to encode corpora."""
    return ByteVocabulary.from_file(_vocabulary_path(BPE_VOCABULARY, tokenizer_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _compute_digests(token_ids: Column, vocabulary: ByteVocabulary) -> Column:
    def digest_chunk(id_lists: pa.ListArray) -> pa.StructArray:
        lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
        packed = np.split(
            id_lists.flatten().to_numpy().astype("<u4"), np.cumsum(lengths)[:-1]
        )
        decoded = vocabulary.decode(id_lists).cast(pa.binary()).to_pylist()
        return to_struct_array(
            n_tokens=lengths,
            ids_sha256=[hashlib.sha256(data).hexdigest() for data in packed],
            decoded_sha256=[hashlib.sha256(data).hexdigest() for data in decoded],
        )

    @arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest_udf(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [digest_chunk(chunk) for chunk in bpe.chunk_token_ids(id_lists)]
        )

    return digest_udf(token_ids)
