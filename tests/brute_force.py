"""Single-machine reference implementations that use dense arrays and independent algorithms."""

import hashlib
from functools import cache
from typing import NamedTuple

import numpy as np

from scorewright.plans import ingest_sql, preparation_sql
from tests.comparison import run_sql


class Sample(NamedTuple):
    ids: np.ndarray
    line_ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def where(self, mask) -> "Sample":
        return Sample(*(column[mask] for column in self))

    def bucket(self, salt: str, n_buckets: int) -> np.ndarray:
        digests = (
            hashlib.md5(f"{salt}:{key}".encode()).hexdigest() for key in self.ids
        )
        return np.array([int(digest[:8], 16) % n_buckets for digest in digests])

    def split(self, percent: int, salt: str = "split") -> tuple["Sample", "Sample"]:
        in_first_split = self.bucket(salt, 100) < percent
        return self.where(in_first_split), self.where(~in_first_split)

    def folds(self) -> list[tuple["Sample", "Sample"]]:
        fold_ids = self.bucket("fold", 3)
        return [
            (self.where(fold_ids != fold), self.where(fold_ids == fold))
            for fold in range(3)
        ]

    def times(self, matrix: np.ndarray) -> "Sample":
        return self._replace(x=self.x @ matrix)


class LogisticSolution(NamedTuple):
    """A logistic model on features standardized with the mean and standard deviation of ``fitted``."""

    fitted: np.ndarray
    intercept: float
    weights: np.ndarray
    objective: float

    def log_odds(self, sample: Sample) -> np.ndarray:
        return (standardize(sample.x, self.fitted) * self.weights).sum(
            axis=1
        ) + self.intercept

    def auc(self, sample: Sample) -> float:
        return auc(self.log_odds(sample), sample.y)


@cache
def customers(data_dir: str) -> Sample:
    df = run_sql(preparation_sql.FEATURE_VECTORS, data_dir).to_pandas()
    return Sample(df.id.values, df.id.values, np.stack(df.features), df.label.values)


@cache
def csv_customers(data_dir: str) -> Sample:
    df = run_sql(ingest_sql.CSV_LOAD, data_dir).to_pandas().sort_values("line_id")
    return Sample(
        df.id.values, df.line_id.values, np.stack(df.features), df.target.values
    )


@cache
def usage(data_dir: str) -> Sample:
    df = run_sql(ingest_sql.SPARSE_LOAD, data_dir).to_pandas()
    x = np.zeros((len(df), df.width[0]))
    for dense_row, indices, entries in zip(x, df.indices, df.entries):
        dense_row[indices] = entries
    return Sample(df.line_id.values, df.line_id.values, x, df.label.values)


def sample_std(x: np.ndarray) -> np.ndarray:
    return x.std(axis=0, ddof=1) * (np.ptp(x, axis=0) > 0)


def standardize(x: np.ndarray, x_train: np.ndarray | None = None) -> np.ndarray:
    x_train = x if x_train is None else x_train
    std = sample_std(x_train)
    return (x - x_train.mean(axis=0)) / np.where(std > 0, std, np.inf)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds, y, weights=None) -> float:
    return np.average(np.logaddexp(0, log_odds) - y * log_odds, weights=weights)


def penalty(weights: np.ndarray, reg_param: float, elastic_net: float) -> float:
    return reg_param * np.sum(
        elastic_net * np.abs(weights) + (1 - elastic_net) * weights**2 / 2
    )


def auc(scores, y) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = np.asarray(scores)[y == 1]
    negatives = np.asarray(scores)[y == 0]
    if not (len(positives) and len(negatives)):
        return None
    return np.mean(
        [np.mean((score > negatives) + (score == negatives) / 2) for score in positives]
    )


def confusion(log_odds: np.ndarray, y: np.ndarray) -> tuple[int, ...]:
    return tuple(np.bincount(2 * y.astype(int) + (log_odds > 0), minlength=4))


def solve_logistic(
    sample: Sample, reg_param: float, elastic_net: float, row_weights=None
) -> LogisticSolution:
    """Fit regularized logistic regression by accelerated proximal gradient descent with restarts."""
    y = sample.y
    design = np.column_stack([np.ones(len(sample.y)), standardize(sample.x)])
    normalized_weights = (
        np.full(len(y), 1 / len(y))
        if row_weights is None
        else row_weights / row_weights.sum()
    )
    reg_strength = reg_param * (np.arange(design.shape[1]) > 0)
    step_size = 1 / (
        np.linalg.norm(design * np.sqrt(normalized_weights)[:, None], 2) ** 2 / 4
        + reg_param
    )
    coefs = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(20_000):
        gradient = (normalized_weights * (sigmoid(design @ lookahead) - y)) @ design
        next_coefs = lookahead - step_size * (
            gradient + reg_strength * (1 - elastic_net) * lookahead
        )
        next_coefs = np.sign(next_coefs) * np.maximum(
            np.abs(next_coefs) - step_size * reg_strength * elastic_net, 0
        )
        if np.abs(next_coefs - lookahead).max() < 1e-11:
            break
        momentum_steps = (
            0
            if (lookahead - next_coefs) @ (next_coefs - coefs) > 0
            else momentum_steps + 1
        )
        coefs, lookahead = next_coefs, next_coefs + momentum_steps / (
            momentum_steps + 3
        ) * (next_coefs - coefs)
    objective = log_loss(design @ coefs, y, normalized_weights) + penalty(
        coefs[1:], reg_param, elastic_net
    )
    return LogisticSolution(sample.x, coefs[0], coefs[1:], objective)


def components(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return PCA variances and sign-normalized loadings from the SVD of the centred data."""
    _, singular_values, directions = np.linalg.svd(
        x - x.mean(axis=0), full_matrices=False
    )
    dominant_loadings = directions[
        np.arange(len(directions)), np.abs(directions).argmax(axis=1)
    ]
    return singular_values**2 / (len(x) - 1), directions.T * np.sign(dominant_loadings)


def node_row_masks(nodes, x: np.ndarray) -> dict[int, np.ndarray]:
    """Return a boolean mask of the rows that reach each node of a tree, keyed by node number."""
    masks = {1: np.ones(len(x), bool)}
    for node in sorted(nodes, key=lambda node: node.node_no):
        if node.feature is not None:
            goes_left = x[:, int(node.feature[1:]) - 1] <= node.threshold
            masks[2 * node.node_no] = masks[node.node_no] & goes_left
            masks[2 * node.node_no + 1] = masks[node.node_no] & ~goes_left
    assert masks.keys() == {node.node_no for node in nodes}
    return masks


def best_split_gain(x: np.ndarray, y: np.ndarray) -> float:
    """Return the maximum variance reduction in ``y`` over all features and thresholds."""
    best_gain, n_left = 0.0, np.arange(1, len(y))
    for column in x.T:
        order = np.argsort(column)
        left_residual_sums = np.cumsum(y[order] - y.mean())[:-1]
        gains = left_residual_sums**2 / (n_left * (len(y) - n_left))
        best_gain = gains.max(where=np.diff(column[order]) > 0, initial=best_gain)
    return best_gain
