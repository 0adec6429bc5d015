"""Deterministic train, validation and test splits based only on a row's key.

``randomSplit`` sorts every partition and depends on the partitioning. A salted hash needs no sort
or shuffle, keeps all of a customer's rows in the same split, and is stable as the data grows.

Model fitting uses a ``part`` column: ``TEST`` for held-out rows, and the validation fold number
for training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from scorewright.functions.hashing import hash_bucket

TEST = -1
TRAIN = 0
VALIDATION = 1
N_FOLDS = 3
FOLDS = tuple(range(N_FOLDS))


def is_training(key: str, train_percent: int) -> Column:
    """Return whether a row belongs to the training set."""
    return hash_bucket(key, "split", 100) < train_percent


def subset(key: str, train_percent: int) -> Column:
    """Return a row's split name, ``train`` or ``test``."""
    return when(is_training(key, train_percent), "train").otherwise("test")


def fold(key: str, n_folds: int = N_FOLDS) -> Column:
    """Return a row's validation fold, independent of the train/test split."""
    return hash_bucket(key, "fold", n_folds)


def with_holdout(df: DataFrame, key: str, train_percent: int) -> DataFrame:
    """Add a ``part`` column holding ``TRAIN`` or ``TEST``."""
    return _with_part(df, key, train_percent, lit(TRAIN))


def with_folds(
    df: DataFrame, key: str, train_percent: int, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a ``part`` column holding a fold number or ``TEST``."""
    return _with_part(df, key, train_percent, fold(key, n_folds))


def with_validation(
    df: DataFrame, key: str, train_percent: int, fit_percent: int
) -> DataFrame:
    """Add a ``part`` column holding ``TRAIN`` or ``VALIDATION`` for training rows, or ``TEST``."""
    part = when(hash_bucket(key, "tune", 100) < fit_percent, TRAIN).otherwise(
        VALIDATION
    )
    return _with_part(df, key, train_percent, part)


def parts_excluding(parts: Sequence[int], held_out: int | None) -> tuple[int, ...]:
    """Return the splits to train on, excluding ``held_out``."""
    return tuple(part for part in parts if part != held_out)


def training_rows(df: DataFrame) -> DataFrame:
    """Return all rows outside the test set."""
    return df.where(col("part") != TEST)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return df.where(col("part") == TEST)


def _with_part(
    df: DataFrame, key: str, train_percent: int, training_part: Column
) -> DataFrame:
    part = when(is_training(key, train_percent), training_part).otherwise(TEST)
    return df.withColumn("part", part)
