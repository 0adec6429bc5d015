"""Toxicity grading by ordinal regression on hashed word and prefix features.

The model is fitted on all labelled documents. Spark extracts the features, selects the most
discriminative ones, and aggregates the loss derivatives in a few passes, so only model-sized
aggregates are collected to the driver. Scoring then takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from scorewright.frames import unique_column_name
from scorewright.functions.vectors import with_num_features
from scorewright.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal_distributed,
    log_loss,
)
from scorewright.llm.ragged import list_array, parent_indices, run_start_mask
from scorewright.llm.tables import materialize, with_struct_fields
from scorewright.llm.texts import (
    apply_text_udf,
    to_struct_array,
    iter_text_chunks,
    sanitize_text,
)
from scorewright.llm.words import hash_strings, terms
from scorewright.operators.blocks import Block, aggregate_blocks
from scorewright.operators.lookup import MAX_BROADCAST_ROWS
from scorewright.operators.reduction import reduce_partitions

FEATURE_BITS = 20
N_FEATURES = 2**FEATURE_BITS
# Word prefixes are features too, so the model generalizes to other forms of the same word.
STEM_LENGTHS = (4, 6)
# A feature reaches half its maximum value at this relative term frequency. Text lengths are
# padded so that a single word cannot dominate a very short text.
HALF_SATURATION_RATIO = 0.01
PADDING_WORDS = 50

MAX_MODEL_FEATURES = 512
LASSO, RIDGE = 0.05, 0.0025

# Labels too large to broadcast are joined in slices, so only one slice's shuffle data is on disk.
_JOIN_SLICES = 3
_ROUNDING_TOLERANCE = 1e-4
_GRADES_SCHEMA = (
    "struct<severity: double, toxic_probability: double, grade: int, toxic: boolean>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: selected hashed features, their weights, observed grades and thresholds."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def grade(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Append ``severity``, ``toxic_probability``, ``grade`` and ``toxic``.

        These are the expected grade, the probability of a grade above 0, the median grade, and
        whether the median is above 0. A null or empty text has no features, so its prediction
        depends only on the thresholds.
        """
        return with_struct_fields(docs, self._grades(text_col))

    def drop_toxic(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out rows classified as ``toxic``, leaving the other rows unchanged."""
        temp_col = unique_column_name("grades", docs)
        return (
            docs.withColumn(temp_col, self._grades(text_col))
            .where(~col(temp_col)["toxic"])
            .drop(temp_col)
        )

    def _grades(self, text_col: str) -> Column:
        return apply_text_udf(self._grade_texts, _GRADES_SCHEMA, text_col)

    def _grade_texts(self, texts: pa.Array) -> pa.StructArray:
        rows, columns, values = _slice_features(
            extract_text_features(texts), self.features
        )
        scores = np.bincount(rows, values * self.weights[columns], len(texts))
        exceedance = exceedance_probabilities(scores, self.thresholds)
        probabilities = -np.diff(exceedance, prepend=1.0, append=0.0)
        median = self.grades[np.sum(exceedance > 0.5, axis=1)]
        return to_struct_array(
            severity=probabilities @ self.grades,
            toxic_probability=probabilities @ (self.grades > 0),
            grade=median.astype(np.int32),
            toxic=median > 0,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int | None = None,
    max_features: int = MAX_MODEL_FEATURES,
) -> ToxicityModel:
    """Fit a model on the integer grades in ``labels``, where 0 is harmless and higher is worse.

    All labelled documents are used unless ``max_rows`` is set, which samples that many ids by
    hash. The model has at most ``max_features`` features. Labels with a null id, a null grade or no
    matching document are ignored. Ids are deduplicated, keeping the highest grade and the first
    text in sort order. If only one grade occurs, the model always predicts it; with no labels, it
    always predicts 0.
    """
    labelled_df = _join_labels(docs, labels, grade_col, id_col, text_col, max_rows)
    grade_counts = sorted(labelled_df.groupBy("grade").count().collect())
    grades, counts = np.array(grade_counts, np.int64).reshape(-1, 2).T
    if len(grades) < 2:
        empty = np.zeros(0, np.int64)
        return ToxicityModel(
            empty, empty, grades if len(grades) else np.array([0]), empty
        )
    features = _select_top_features(labelled_df, max_features)

    def vectorize(texts: pa.Array) -> pa.StructArray:
        rows, columns, values = _slice_features(extract_text_features(texts), features)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return to_struct_array(
            indices=list_array(offsets, columns), values=list_array(offsets, values)
        )

    vectors = apply_text_udf(
        vectorize, "struct<indices: array<int>, values: array<float>>", "text"
    )
    train_df = materialize(
        labelled_df.select(col("grade").alias("label"), vectors.alias("features")),
        "cells",
    )
    loss_fn = partial(
        _aggregate_loss, with_num_features(train_df, len(features)), grades
    )
    weights, thresholds = fit_ordinal_distributed(
        loss_fn, len(features), counts, LASSO, RIDGE
    )
    return ToxicityModel(features, weights, grades, thresholds)


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return each text's hashed term and stem frequencies, scaled to [0, 1), in row order.

    As in BM25, counts saturate relative to text length. The same relative frequency therefore has
    about the same value in short and long texts, and no repeated word can dominate.
    """
    words = terms(texts)
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in STEM_LENGTHS
    )
    hashes = [
        words.distinct_hashes,
        *(hash_strings(prefixes) >> FEATURE_BITS for prefixes in stems),
    ]
    keys = (np.stack(hashes) % N_FEATURES).astype(np.int64).take(words.codes, axis=1)
    keys = np.sort(keys + (parent_indices(words.lengths) << FEATURE_BITS), axis=None)
    run_starts = np.flatnonzero(run_start_mask(keys))
    rows = keys[run_starts] >> FEATURE_BITS
    columns = keys[run_starts] & (N_FEATURES - 1)
    counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
    half_saturation = (HALF_SATURATION_RATIO * (words.lengths + PADDING_WORDS)).astype(
        np.float32
    )
    return SparseRows(rows, columns, counts / (counts + half_saturation[rows]))


def _join_labels(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    id_col: str,
    text_col: str,
    max_rows: int | None,
) -> DataFrame:
    grades_df = labels.select(
        col(id_col).alias("id"), col(grade_col).cast("int").alias("grade")
    )
    max_grades = grades_df.dropna().groupBy("id").agg(F.max("grade").alias("grade"))
    if max_rows is not None:
        max_grades = max_grades.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    max_grades = materialize(max_grades, "labels")

    def join_and_deduplicate(texts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        by_id = texts_df.join(labels_df, "id").groupBy("id", "grade")
        return materialize(by_id.agg(F.min("text").alias("text")), "labelled")

    if max_grades.count() <= MAX_BROADCAST_ROWS:
        return join_and_deduplicate(texts, broadcast(max_grades))
    slice_filters = (
        pmod(xxhash64("id"), lit(_JOIN_SLICES)) == i for i in range(_JOIN_SLICES)
    )
    return reduce(
        DataFrame.union,
        (
            join_and_deduplicate(texts.where(in_slice), max_grades)
            for in_slice in slice_filters
        ),
    )


def _aggregate_loss(
    rows: DataFrame, grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Compute the total loss, gradient and Hessian in one pass over the rows."""

    def compute_block_loss(block: Block) -> dict[str, float | np.ndarray]:
        matrix = SparseRows(
            block.row_of, block.indices, block.values.astype(np.float64)
        )
        sums = log_loss(
            matrix, np.searchsorted(grades, block.labels), weights, thresholds
        )
        return dict(zip(("loss", "gradient", "hessian"), sums))

    sums = aggregate_blocks(
        rows, compute_block_loss, 8 * (len(weights) + len(thresholds)) ** 2
    )
    return sums["loss"], sums["gradient"], sums["hessian"]


def _select_top_features(labelled_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most correlated with the grade, among those in at least two documents."""

    def sum_feature_stats(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((4, N_FEATURES), np.float32)
        for chunk in iter_text_chunks(batches):
            rows, columns, values = extract_text_features(chunk["text"])
            cross_products = values * chunk["grade"].to_numpy()[rows]
            for total, summands in zip(
                totals, (None, values, values**2, cross_products)
            ):
                total += np.bincount(columns, summands, N_FEATURES)
        return totals

    totals = reduce_partitions(
        labelled_df.select("text", "grade"), sum_feature_stats, 16 * N_FEATURES
    )
    doc_freq, sums, square_sums, cross_sums = totals
    n_rows, mean_grade = labelled_df.agg(count("*"), avg("grade")).first()
    scatter = square_sums - sums**2 / n_rows
    candidates = np.flatnonzero(
        (doc_freq > 1) & (scatter > _ROUNDING_TOLERANCE * square_sums)
    )
    scores = (cross_sums[candidates] - sums[candidates] * mean_grade) ** 2 / scatter[
        candidates
    ]
    return np.sort(candidates[np.argsort(-scores, kind="stable")[:max_features]])


def _slice_features(matrix: SparseRows, features: np.ndarray) -> SparseRows:
    """Select the given feature columns, reindexed by their position in ``features``."""
    feature_to_column = np.full(N_FEATURES, -1, np.int32)
    feature_to_column[features] = np.arange(len(features))
    columns = feature_to_column[matrix.columns]
    is_selected = columns >= 0
    return SparseRows(
        matrix.rows[is_selected], columns[is_selected], matrix.values[is_selected]
    )
