"""DuckDB SQL equivalents of the exact results in :mod:`scorewright.plans.selection`."""

from scorewright.plans.scoring_sql import bayes_log_likelihood_ratio
from scorewright.sources.catalog_sql import SPARSE_LINES, areas, bucket

_TRIALS = [
    (candidate, fold, smoothing)
    for candidate, smoothing in enumerate((0.1, 1.0, 10.0))
    for fold in range(3)
]

_VALIDATION_SCORES = " UNION ALL ".join(
    f"""SELECT {candidate} AS candidate, {fold} AS fold, label, evidence
        FROM {bayes_log_likelihood_ratio(f"({bucket('fold', 'line_id', 3)} != {fold})", smoothing)}"""
    for candidate, fold, smoothing in _TRIALS
)

CROSS_VALIDATE_BAYES = f"""
    WITH {SPARSE_LINES},
    scored AS ({_VALIDATION_SCORES}),
    judged AS (
        SELECT candidate, fold, smoothing::DOUBLE AS smoothing,
               coalesce(n_positive + n_negative, 0) AS n_validation,
               auc, avg(auc) OVER (PARTITION BY candidate) AS mean_auc
        FROM (VALUES {", ".join(map(str, _TRIALS))}) AS trials(candidate, fold, smoothing)
        LEFT JOIN {areas("scored", "evidence", "candidate, fold")} USING (candidate, fold))
    SELECT *, candidate = first(candidate) OVER (
        ORDER BY round(mean_auc, 9) DESC NULLS LAST, candidate) AS is_best
    FROM judged"""
