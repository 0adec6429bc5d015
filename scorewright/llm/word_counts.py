"""Exact word counts over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, octet_length

from scorewright.llm.texts import iter_text_chunks, sanitize_text
from scorewright.llm.words import Words


def count_words(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    text_col: str = "text",
    **subsets: Column,
) -> DataFrame:
    """Return each ``word`` with its total ``count`` and its count in each named subset of rows.

    Counts are pre-aggregated per chunk and task before the shuffle, so frequent words do not
    become hot keys.
    """
    subset_names = list(subsets)

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = tokenize(chunk["text"])
            counts = {"count": np.bincount(words.codes, minlength=len(words.distinct))}
            for name in subset_names:
                in_subset = np.repeat(
                    chunk[name].to_numpy(zero_copy_only=False), words.lengths
                )
                counts[name] = np.bincount(
                    words.codes[in_subset], minlength=len(words.distinct)
                )
            yield pa.record_batch({"word": words.distinct.cast(pa.string()), **counts})

    flags = [
        coalesce(condition, lit(False)).alias(name)
        for name, condition in subsets.items()
    ]
    texts = docs.select(sanitize_text(text_col).alias("text"), *flags)
    count_cols = ["count", *subset_names]
    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    partial_counts = texts.mapInArrow(count_chunks, schema)
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def collect_top_words(counts: DataFrame, n_words: int, max_bytes: int = 64) -> pa.Table:
    """Collect the top ``n_words`` words from materialized counts, most frequent first.

    Words that occur only once or exceed ``max_bytes`` are excluded, and ties are broken by sort
    order. A histogram of the counts gives the minimum qualifying count, which avoids having every
    task send its local top ``n_words``.
    """
    eligible = counts.where((col("count") > 1) & (octet_length("word") <= max_bytes))
    histogram = eligible.groupBy("count").agg(count("*").alias("n_words"))
    top_bins = histogram.orderBy(desc("count")).limit(n_words).toArrow()
    reaches_limit = np.cumsum(top_bins["n_words"].to_numpy()) >= n_words
    min_count = int(top_bins["count"].to_numpy()[reaches_limit].max(initial=0))
    frequent = eligible.where(col("count") >= min_count)
    return frequent.orderBy(desc("count"), "word").limit(n_words).toArrow()
