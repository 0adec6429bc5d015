"""Hyperparameter tuning by validation AUC."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnotnull, posexplode, when

from scorewright.errors import UnusableDataError
from scorewright.frames import cached
from scorewright.models.linear import LinearModel, Penalty
from scorewright.models.shared_fits import FitSpec, fit_together
from scorewright.operators.moments import GroupedMoments
from scorewright.operators.ranking import area_under_roc
from scorewright.operators.splitting import parts_excluding

# AUCs equal to this many decimals are tied; smaller differences come from summation order.
AUC_DECIMALS = 9


def penalty_grid(
    reg_params: Sequence[float], elastic_nets: Sequence[float]
) -> list[Penalty]:
    """Return all combinations of the two lists, with ``reg_params`` varying fastest."""
    return [
        Penalty(reg_param, l1_ratio)
        for l1_ratio in elastic_nets
        for reg_param in reg_params
    ]


@dataclass(frozen=True)
class ValidationResult:
    """Validation AUC per ``(candidate, fold)``, omitting pairs where it is undefined."""

    aucs: Mapping[tuple[int, int], float]

    def mean_auc(self, candidate: int) -> float | None:
        """Return the candidate's unweighted mean AUC across folds."""
        fold_aucs = [
            auc
            for (candidate_id, _), auc in self.aucs.items()
            if candidate_id == candidate
        ]
        return fmean(fold_aucs) if fold_aucs else None

    @property
    def best(self) -> int:
        """The candidate with the highest mean AUC (lowest index on ties, 0 if there is no AUC)."""
        evaluated = sorted({candidate for candidate, _ in self.aucs})
        return max(
            evaluated,
            key=lambda candidate: round(self.mean_auc(candidate), AUC_DECIMALS),
            default=0,
        )

    def require_best_auc(self) -> float:
        """Return the best candidate's mean AUC, raising if no fold could be validated."""
        if not self.aucs:
            raise UnusableDataError(
                "no fold can be validated: it and the rest need both classes"
            )
        return self.mean_auc(self.best)

    def outcome(
        self, candidate: int, fold: int
    ) -> tuple[float | None, float | None, bool]:
        """Return the candidate's AUC on ``fold``, its mean AUC, and whether it is the best."""
        return (
            self.aucs.get((candidate, fold)),
            self.mean_auc(candidate),
            candidate == self.best,
        )


def evaluate_candidates(scored_df: DataFrame) -> ValidationResult:
    """Compute the validation AUC per ``candidate`` and ``part`` from ``score`` and ``label``."""
    auc_rows = (
        area_under_roc(scored_df, ["candidate", "part"])
        .where(isnotnull("auc"))
        .collect()
    )
    return ValidationResult({(row.candidate, row.part): row.auc for row in auc_rows})


def tune_logistic(
    rows: DataFrame,
    moments: GroupedMoments,
    candidates: Sequence[Penalty],
    parts: Sequence[int],
    folds: Sequence[int],
    make_fit_spec: Callable[[Penalty, tuple[int, ...]], FitSpec] = FitSpec,
) -> tuple[ValidationResult, LinearModel | None]:
    """Validate each candidate on each of ``folds`` after training it on the other ``parts``.

    Also returns the best candidate refit on all ``parts``, or ``None`` if those lack a class. Only
    the best is refit; a single candidate needs no selection, so its refit shares the folds' passes.
    """
    holdout_folds = (*folds, None) if len(candidates) == 1 else folds
    fit_specs = {
        (candidate, fold): make_fit_spec(penalty, train_parts)
        for fold in holdout_folds
        if all(moments.class_counts(train_parts := parts_excluding(parts, fold)))
        for candidate, penalty in enumerate(candidates)
    }
    models = dict(zip(fit_specs, fit_together(rows, moments, list(fit_specs.values()))))

    scores_by_fold = [
        when(
            col("part") == fold,
            array(
                *(
                    models[candidate, fold].log_odds()
                    for candidate in range(len(candidates))
                )
            ),
        )
        for fold in folds
        if (0, fold) in models
    ]
    validation = ValidationResult({})
    if scores_by_fold:
        scores = posexplode(coalesce(*scores_by_fold)).alias("candidate", "score")
        with cached(rows.select("part", "label", scores)) as scored_df:
            validation = evaluate_candidates(scored_df)
    best_model = models.get((validation.best, None))
    if best_model is None and all(moments.class_counts(parts)):
        (best_model,) = fit_together(
            rows, moments, [make_fit_spec(candidates[validation.best], tuple(parts))]
        )
    return validation, best_model
