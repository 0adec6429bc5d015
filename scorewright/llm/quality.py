"""Document quality filtering based on per-host line frequency.

Boilerplate such as menus, footers and notices repeats across many pages of a site. Lines are
normalized and hashed, their document frequency is computed per host, lines above the thresholds
are removed, and a document is rejected if too little text remains. Everything is implemented in
Spark SQL, and evaluation shuffles only hashes and counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from scorewright.frames import unique_column_name
from scorewright.llm.tables import row_key, materialize
from scorewright.llm.texts import sanitize_text
from scorewright.operators.lookup import lookup_join

SYMBOL_PATTERN = "[#*$%&|<>]"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_INLINE_WHITESPACE_PATTERN = r"[\t\x0B\f\r]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line removal and document filtering.

    A line is removed if it appears in more than ``max_line_share`` of a host's documents, or in
    more than ``max_line_docs`` of them. Lines in at most ``tolerated_line_docs`` documents are
    always kept. Documents with identical text count once, so that exact duplicates do not cause
    the original's lines to be removed.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them belong to repeated trigrams. It is also rejected if line removal
    leaves fewer than ``min_words`` words or drops more than ``max_removed_percent`` of its words.
    """

    max_line_share: float = 0.01
    max_line_docs: int = 1000
    tolerated_line_docs: int = 4
    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return each row's id, ``QUALITY_METRICS``, ``base_failed``, ``kept`` and removed lines.

    ``removed_lines`` holds zero-based line numbers, and ``n_removed_words`` counts their words.
    Line comparison ignores case, whitespace and numeric values, and blank lines are never removed.
    Null or empty texts get 0 for every metric and are rejected. Rows with a null host are grouped
    as one host. Duplicate rows get the same result.
    """
    verdicts = _compute_verdicts(docs, rules, id_col, text_col, host_col)
    return verdicts.select(col("key.id").alias(id_col), *verdicts.drop("key").columns)


def clean_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with frequent lines removed."""
    key_col = unique_column_name("key", docs)
    removed_col = unique_column_name("removed_lines", docs)
    accepted = _compute_verdicts(docs, rules, id_col, text_col, host_col).where("kept")
    removals = accepted.select(
        col("key").alias(key_col), col("removed_lines").alias(removed_col)
    ).distinct()
    keyed_docs = docs.withColumn(key_col, _key(id_col, text_col, host_col))
    lines_col = unique_column_name("lines", docs)
    with_lines = keyed_docs.join(removals.hint("shuffle_hash"), key_col).withColumn(
        lines_col, split(sanitize_text(text_col), "\n")
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda number: col(lines_col)[number]), "\n"
    )
    return with_lines.withColumn(text_col, cleaned_text).drop(
        key_col, removed_col, lines_col
    )


def _key(id_col: str, text_col: str, host_col: str) -> Column:
    return row_key(id_col, xxhash64(text_col), host_col)


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, id_col: str, text_col: str, host_col: str
) -> DataFrame:
    texts = docs.select(
        _key(id_col, text_col, host_col).alias("key"),
        xxhash64(host_col).alias("host"),
        sanitize_text(text_col).alias("text"),
    )
    profiles = materialize(_profile_texts(texts), "line-profiles")
    lines = profiles.select("key", "host", "text_hash", inline("lines"))
    frequent_lines = materialize(
        _find_frequent_lines(profiles, lines, rules), "frequent-lines"
    )
    removals = (
        lookup_join(lines, frequent_lines, ["host", "line"], F.hash("key"))
        .select("key", "number", "n_words")
        .distinct()
        .groupBy("key")
        .agg(
            F.sum("n_words").alias("n_removed_words"),
            sort_array(collect_list("number")).alias("removed_lines"),
        )
    )

    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > rules.max_removed_percent * n_words
    fails_after_removal = (
        n_words - n_removed < rules.min_words
    ) | exceeds_removal_limit
    return profiles.join(removals, "key", "left").select(
        "key",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        (~base_failed & ~fails_after_removal).alias("kept"),
        n_removed.alias("n_removed_words"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``host`` and ``line`` hashes whose document frequency exceeds the thresholds.

    A distinct count includes the counted value in its first shuffle key, which mitigates skew from
    hot hosts and lines.
    """
    n_docs = count_distinct("text_hash")
    line_counts = lines.groupBy("host", "line").agg(n_docs.alias("n_docs"))
    shared_lines = materialize(
        line_counts.where(col("n_docs") > rules.tolerated_line_docs), "shared-lines"
    )
    host_counts = materialize(
        profiles.groupBy("host").agg(n_docs.alias("host_docs")), "hosts"
    )
    threshold = least(col("host_docs") * rules.max_line_share, lit(rules.max_line_docs))
    with_host_counts = lookup_join(shared_lines, host_counts, ["host"], col("line"))
    return with_host_counts.where(col("n_docs") > threshold).select("host", "line")


def _profile_texts(texts: DataFrame) -> DataFrame:
    """Compute the quality metrics and line hashes needed to evaluate each text."""
    derived_columns = {
        "raw_lines": split("text", "\n"),
        "line_words": transform(
            split(regexp_replace("text", _INLINE_WHITESPACE_PATTERN, " "), "\n"),
            lambda line: array_remove(split(line, " "), ""),
        ),
        "words": flatten("line_words"),
        "windows": _sorted_trigrams(col("words")),
    }
    for name, expr in derived_columns.items():
        texts = texts.withColumn(name, expr)

    line_words = col("line_words")
    nonblank_lines = F.filter(
        "raw_lines", lambda _, number: size(line_words[number]) > 0
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(nonblank_lines) - size(array_distinct(nonblank_lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    lines = F.filter(
        transform(line_words, _line_profile), lambda line: line["n_words"] > 0
    )
    return texts.select(
        "key",
        "host",
        xxhash64("text").alias("text_hash"),
        *(metrics[name].cast("long").alias(name) for name in QUALITY_METRICS),
        lines.alias("lines"),
    )


def _line_profile(words: Column, number: Column) -> Column:
    normalized = regexp_replace(lower(array_join(words, " ")), "[0-9]+", "0")
    return struct(
        number.alias("number"),
        xxhash64(normalized).alias("line"),
        size(words).alias("n_words"),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram's hash and position, sorted so that duplicates are adjacent."""

    def build_trigram(first_word: Column, position: Column) -> Column:
        trigram_hash = xxhash64(first_word, words[position + 1], words[position + 2])
        return struct(trigram_hash.alias("hash"), position.alias("at"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        previous = get(trigrams, index - 1)
        following = get(trigrams, index + 1)
        return (previous["hash"] == trigram["hash"]) | (
            following["hash"] == trigram["hash"]
        )

    def word_positions(trigram: Column) -> Column:
        return array(trigram["at"], trigram["at"] + 1, trigram["at"] + 2)

    return size(
        array_distinct(
            flatten(transform(F.filter(trigrams, is_duplicate), word_positions))
        )
    )
