"""Multinomial naive Bayes for sparse counts.

The fitted state is one table of ``total`` per ``label`` and feature ``index``, where the index
``ROW_MARKER`` holds the class's row count. Totals are additive, so one pass over the data covers
all folds, smoothing candidates and streaming batches. The table stays distributed regardless of
the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    log,
    raise_error,
    when,
    zip_with,
)

from scorewright.functions.numeric import array_sum, constant_array
from scorewright.functions.vectors import ROW_MARKER, explode_active_entries
from scorewright.operators.lookup import lookup_slot_values
from scorewright.operators.splitting import TRAIN

LABELS = (0, 1)


def count_totals(df: DataFrame) -> DataFrame:
    """Compute ``total`` by ``part``, ``label`` and ``index``; ``part`` defaults to ``TRAIN``."""
    part = col("part") if "part" in df.columns else lit(TRAIN)
    entries_df = df.select(
        part.alias("part"), col("label").cast("int"), explode_active_entries()
    )
    error = raise_error(
        lit("multinomial naive Bayes needs values that are not negative")
    )
    count = when(col("value") < 0, error).otherwise(col("value"))
    return merge_totals(entries_df.withColumn("total", count))


def merge_totals(totals_df: DataFrame) -> DataFrame:
    """Sum partial totals by ``part``, ``label`` and ``index``."""
    return totals_df.groupBy("part", "label", "index").agg(
        F.sum("total").alias("total")
    )


class MultinomialBayes:
    """Naive Bayes models backed by the stored or cached output of :func:`count_totals`."""

    def __init__(self, totals_df: DataFrame):
        is_marker = col("index") == ROW_MARKER
        group_stats_df = totals_df.groupBy("part", "label").agg(
            F.sum(when(is_marker, col("total"))).alias("n_rows"),
            F.sum(when(is_marker, 0.0).otherwise(col("total"))).alias("mass"),
            F.max("index").alias("last_index"),
        )
        self._totals = totals_df.where(~is_marker)
        self._groups = group_stats_df.collect()
        self.width = max((group.last_index + 1 for group in self._groups), default=0)

    def class_counts(self, parts: Collection[int] | None = None) -> list[int]:
        """Return the negative and positive row counts in ``parts`` (all parts by default)."""
        return [round(n_rows) for n_rows in self._by_class("n_rows", parts)]

    def likelihoods(self, smoothing: float) -> DataFrame:
        """Return the model over all parts, one row per seen class and 1-based ``feature_index``."""
        counts = self.class_counts()
        class_totals = self._by_class("mass", None)
        labels = [label for label in LABELS if counts[label]]
        zero_totals_df = self._totals.sparkSession.range(self.width).select(
            explode(constant_array(labels, "int")).alias("label"),
            col("id").cast("int").alias("index"),
            lit(0.0).alias("total"),
        )
        totals_df = (
            zero_totals_df.unionByName(self._totals.drop("part"))
            .groupBy("label", "index")
            .agg(F.sum("total").alias("total"))
        )
        class_total, n_rows = (
            constant_array(values)[col("label")] for values in (class_totals, counts)
        )
        likelihood = (col("total") + smoothing) / (class_total + smoothing * self.width)
        prior = (n_rows + smoothing) / (sum(counts) + smoothing * len(labels))
        return totals_df.select(
            "label",
            (col("index") + 1).alias("feature_index"),
            "total",
            log(likelihood).alias("log_likelihood"),
            log(prior).alias("log_prior"),
        )

    def prior_log_odds(self, parts: Collection[int], smoothing: float) -> float:
        """Return the smoothed prior log-odds of class 1."""
        n_negative, n_positive = self.class_counts(parts)
        return math.log((n_positive + smoothing) / (n_negative + smoothing))

    def with_evidence(
        self,
        df: DataFrame,
        key_col: str,
        parts: Collection[int],
        smoothing_values: Sequence[float],
    ) -> DataFrame:
        """Add an ``evidence`` array with one log-likelihood ratio per smoothing value.

        Uses the model fitted on ``parts``. A feature's log ratio is
        ``ln((total1 + s) / (total0 + s))``, which is 0 for an unseen feature, plus a normalizer
        shared by all features.
        """
        ratio_cols = [f"log_ratios_{i}" for i in range(len(smoothing_values))]
        negative, positive = (
            expr(f"sum(if(label = {label}, total, 0))") for label in LABELS
        )
        ratios_df = (
            self._totals.where(col("part").isin(*parts))
            .groupBy(col("index").alias("slot"))
            .agg(
                *(
                    log((positive + smoothing) / (negative + smoothing)).alias(
                        ratio_col
                    )
                    for ratio_col, smoothing in zip(ratio_cols, smoothing_values)
                )
            )
        )
        negative_total, positive_total = self._by_class("mass", parts)

        def sum_log_ratios(ratio_col: str, smoothing: float) -> Column:
            pseudocount = smoothing * max(self.width, 1)
            normalizer = math.log(
                (negative_total + pseudocount) / (positive_total + pseudocount)
            )
            terms = zip_with(
                "features.values", ratio_col, lambda n, ratio: n * (ratio + normalizer)
            )
            return array_sum(terms)

        with_ratios_df = lookup_slot_values(
            df, key_col, col("features.indices"), ratios_df, self.width
        )
        evidence = array(*map(sum_log_ratios, ratio_cols, smoothing_values))
        return with_ratios_df.withColumn("evidence", evidence).drop(*ratio_cols)

    def _by_class(self, field: str, parts: Collection[int] | None) -> list[float]:
        groups = [
            group for group in self._groups if parts is None or group.part in parts
        ]
        return [
            sum(group[field] for group in groups if group.label == label)
            for label in LABELS
        ]
