"""Hyperparameter tuning and model comparison on held-out data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from scorewright import settings
from scorewright.frames import cached, create_small_dataframe
from scorewright.functions.vectors import get_feature_names
from scorewright.models import trees
from scorewright.models.gaussian_bayes import GaussianBayes
from scorewright.models.linear import NO_PENALTY, TERM_SCHEMA, LinearModel
from scorewright.models.multinomial_bayes import MultinomialBayes, count_totals
from scorewright.models.shared_fits import FitSpec, fit_together
from scorewright.models.tuning import (
    ValidationResult,
    evaluate_candidates,
    tune_logistic,
)
from scorewright.operators import pca
from scorewright.operators.balancing import (
    UNWEIGHTED,
    balancing_weights,
    require_both_classes,
)
from scorewright.operators.confusion import CELLS
from scorewright.operators.moments import (
    GroupedMoments,
    compute_grouped_covariance,
    compute_grouped_moments,
)
from scorewright.operators.ranking import compute_aucs
from scorewright.operators.screening import valid_cached
from scorewright.operators.splitting import (
    FOLDS,
    TEST,
    TRAIN,
    VALIDATION,
    fold,
    held_out_rows,
    parts_excluding,
    training_rows,
    with_folds,
    with_holdout,
    with_validation,
)
from scorewright.operators.staging import stage_for_training
from scorewright.run import Run
from scorewright.sources import catalog

_short_fit = partial(FitSpec, max_iter=settings.SHORT_FIT_MAX_ITER)


def cross_validate_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate the elastic-net grid over three folds and report every fit's AUC.

    Refits the best candidate on all training rows and writes it as ``best_model``.
    """
    run = Run(spark, "cross_validate_logistic", output_dir)
    stats, validation, terms_df = _cross_validate(run, data_dir)
    run.save("best_model", terms_df)
    return create_small_dataframe(
        spark,
        [
            (
                candidate,
                held_out,
                *penalty,
                stats.over(parts_excluding(FOLDS, held_out)).n_rows,
                stats.over([held_out]).n_rows,
                *validation.outcome(candidate, held_out),
            )
            for candidate, penalty in enumerate(settings.TUNING_GRID)
            for held_out in FOLDS
        ],
        "candidate int, fold int, reg_param double, elastic_net double, n_fit bigint, "
        "n_validation bigint, auc double, mean_auc double, is_best boolean",
    )


def best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the terms of the best cross-validated model, refitted on all training rows."""
    stats, validation, terms_df = _cross_validate(
        Run(spark, "best_model", output_dir), data_dir
    )
    require_both_classes(*stats.class_counts(FOLDS))
    best_summary = settings.TUNING_GRID[validation.best]._asdict()
    best_summary["cv_auc"] = validation.mean_auc(validation.best)
    return terms_df.withColumns(
        {name: lit(value).cast("double") for name, value in best_summary.items()}
    )


def train_validation_tune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the elastic-net grid on one validation split, and test only the refitted best model."""
    run = Run(spark, "train_validation_tune", output_dir)
    customers_df = with_validation(
        catalog.customers(spark, data_dir),
        "id",
        settings.TUNING_TRAIN_PERCENT,
        settings.VALIDATION_FIT_PERCENT,
    )
    with valid_cached(run, customers_df) as valid_df:
        stats = compute_grouped_moments(valid_df)
        require_both_classes(*stats.class_counts([TRAIN]))
        validation, refit_model = tune_logistic(
            valid_df,
            stats,
            settings.TUNING_GRID,
            [TRAIN, VALIDATION],
            [VALIDATION],
            _short_fit,
        )
        (test_auc,) = _test_aucs(valid_df, [refit_model])
    return create_small_dataframe(
        spark,
        [
            (
                candidate,
                *penalty,
                stats.over([TRAIN]).n_rows,
                stats.over([VALIDATION]).n_rows,
                validation.mean_auc(candidate),
                candidate == validation.best,
                test_auc if candidate == validation.best else None,
            )
            for candidate, penalty in enumerate(settings.TUNING_GRID)
        ],
        "candidate int, reg_param double, elastic_net double, n_fit bigint, n_validation bigint, "
        "validation_auc double, is_best boolean, test_auc double",
    )


def cross_validate_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the multinomial naive Bayes smoothing parameter with three-fold cross-validation.

    All nine fits reuse one table of totals. Writes the refitted best model as ``best_model``.
    """
    run = Run(spark, "cross_validate_bayes", output_dir)
    parsed_df = catalog.usage_lines(spark, data_dir, counts_only=True)
    with (
        valid_cached(run, parsed_df.withColumn("part", fold("line_id"))) as valid_df,
        cached(count_totals(valid_df)) as totals_df,
    ):
        bayes = MultinomialBayes(totals_df)
        fold_dfs = [
            bayes.with_evidence(
                valid_df.where(col("part") == held_out),
                "line_id",
                parts_excluding(FOLDS, held_out),
                settings.SMOOTHING_GRID,
            )
            for held_out in FOLDS
        ]
        scores = posexplode("evidence").alias("candidate", "score")
        scored_df = reduce(DataFrame.unionByName, fold_dfs).select(
            "part", "label", scores
        )
        validation = evaluate_candidates(run.save("validation_scores", scored_df))
        run.save(
            "best_model", bayes.likelihoods(settings.SMOOTHING_GRID[validation.best])
        )
    return create_small_dataframe(
        spark,
        [
            (
                candidate,
                held_out,
                smoothing,
                sum(bayes.class_counts([held_out])),
                *validation.outcome(candidate, held_out),
            )
            for candidate, smoothing in enumerate(settings.SMOOTHING_GRID)
            for held_out in FOLDS
        ],
        "candidate int, fold int, smoothing double, n_validation bigint, auc double, "
        "mean_auc double, is_best boolean",
    )


def penalty_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare unregularized, ridge and lasso models by test AUC and nonzero coefficient count."""
    penalties = {"none": NO_PENALTY, "ridge": settings.RIDGE, "lasso": settings.LASSO}
    specs = [
        FitSpec(penalty, max_iter=settings.LONG_FIT_MAX_ITER)
        for penalty in penalties.values()
    ]
    with valid_cached(
        Run(spark, "penalty_sweep", output_dir), _load_holdout_split(spark, data_dir)
    ) as valid_df:
        stats = compute_grouped_moments(valid_df)
        models = fit_together(valid_df, stats, specs)
        aucs = _test_aucs(valid_df, models)
    return create_small_dataframe(
        spark,
        [
            (name, *penalty, *_split_sizes(stats), model.n_nonzero, auc)
            for (name, penalty), model, auc in zip(penalties.items(), models, aucs)
        ],
        "penalty string, reg_param double, elastic_net double, n_train bigint, n_test bigint, "
        "n_nonzero int, auc double",
    )


def pca_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure test AUC as a function of the number of principal components."""
    k_values = settings.N_COMPONENTS_GRID
    with valid_cached(
        Run(spark, "pca_sweep", output_dir), _load_holdout_split(spark, data_dir)
    ) as valid_df:
        stats = compute_grouped_covariance(valid_df)
        require_both_classes(*stats.class_counts([TRAIN]))
        pca_model = pca.fit_exact_pca(stats.over(), max(k_values))
        basis = pca_model.loadings * pca.exceeds_variance_tolerance(pca_model.variances)
        specs = [
            FitSpec(settings.COMPONENT_RIDGE, basis=basis[:, :k]) for k in k_values
        ]
        aucs = _test_aucs(valid_df, fit_together(valid_df, stats, specs))
    return create_small_dataframe(
        spark,
        [
            (k, *_split_sizes(stats), pca_model.cumulative_share[k - 1], auc)
            for k, auc in zip(k_values, aucs)
        ],
        "k int, n_train bigint, n_test bigint, variance_share double, auc double",
    )


def pca_scaling_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare test AUC with and without standardization before three-component PCA."""
    run = Run(spark, "pca_scaling_comparison", output_dir)
    with valid_cached(run, _load_holdout_split(spark, data_dir)) as valid_df:
        stats = compute_grouped_covariance(valid_df)
        require_both_classes(*stats.class_counts([TRAIN]))
        moments = stats.over()
        unscaled_pca = pca.fit_exact_pca(moments, settings.N_PLOTTED_COMPONENTS)
        scaled_pca = pca.fit_standardized_pca(moments, settings.N_PLOTTED_COMPONENTS)
        bases = [
            unscaled_pca.loadings,
            scaled_pca.loadings * moments.scale[:, np.newaxis],
        ]
        specs = [FitSpec(settings.COMPONENT_RIDGE, basis=basis) for basis in bases]
        unscaled_auc, scaled_auc = _test_aucs(
            valid_df, fit_together(valid_df, stats, specs)
        )
    return create_small_dataframe(
        spark,
        [
            (
                False,
                *_split_sizes(stats),
                unscaled_pca.cumulative_share[-1],
                unscaled_auc,
            ),
            (True, *_split_sizes(stats), scaled_pca.cumulative_share[-1], scaled_auc),
        ],
        "scaled boolean, n_train bigint, n_test bigint, variance_share double, auc double",
    )


def class_weight_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the ridge model's test AUC and confusion matrix with and without class weights."""
    run = Run(spark, "class_weight_comparison", output_dir)
    with valid_cached(run, _load_holdout_split(spark, data_dir)) as valid_df:
        stats = compute_grouped_moments(valid_df)
        class_weights = balancing_weights(*stats.class_counts([TRAIN]))
        specs = [
            FitSpec(settings.RIDGE, class_weights=weights)
            for weights in (UNWEIGHTED, class_weights)
        ]
        models = fit_together(valid_df, stats, specs)
        aucs = _test_aucs(valid_df, models)
        confusion_matrices = [
            model.confusion(held_out_rows(valid_df)) for model in models
        ]
    _, n_test = _split_sizes(stats)
    return create_small_dataframe(
        spark,
        [
            (
                weighted,
                class_weights.negative,
                n_test,
                auc,
                *(matrix[cell] for cell in CELLS),
            )
            for weighted, auc, matrix in zip((False, True), aucs, confusion_matrices)
        ],
        "weighted boolean, ratio double, n_test bigint, auc double, tn bigint, fp bigint, "
        "fn bigint, tp bigint",
    )


def compare_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the five model families on the same split and rank them by test AUC.

    Standardization does not require a dense copy of the features: naive Bayes and logistic
    regression absorb the scaling into their parameters, and tree splits are scale-invariant.
    """
    run = Run(spark, "compare_classifiers", output_dir)
    vectors_df = stage_for_training(run, _load_holdout_split(spark, data_dir))
    tree_models = trees.fit_all_families(training_rows(vectors_df))
    stats = compute_grouped_moments(vectors_df)
    (logistic,) = fit_together(
        vectors_df, stats, [FitSpec(NO_PENALTY, max_iter=settings.LONG_FIT_MAX_ITER)]
    )
    bayes = GaussianBayes(stats.by_class([TRAIN]), scaling=stats.over())

    scores = {"logistic": logistic.log_odds(), "bayes": bayes.log_odds()}
    scored_df = held_out_rows(vectors_df).withColumns(scores)
    for name, model in tree_models.items():
        predictions_df = trees.with_probability(model, scored_df)
        scored_df = predictions_df.select(
            *scored_df.columns, col("probability").alias(name)
        )
    model_names = [*scores, *tree_models]
    aucs = compute_aucs(
        run.save("scores", scored_df.select("label", *model_names)),
        list(map(col, model_names)),
    )
    return create_small_dataframe(
        spark,
        [
            (
                name,
                *_split_sizes(stats),
                auc,
                None if auc is None else 1 + sum(a > auc for a in aucs),
            )
            for name, auc in zip(model_names, aucs)
        ],
        "model string, n_train bigint, n_test bigint, auc double, place int",
    )


def _cross_validate(
    run: Run, data_dir: str
) -> tuple[GroupedMoments, ValidationResult, DataFrame]:
    customers_df = catalog.customers(run.spark, data_dir)
    with valid_cached(
        run, with_folds(customers_df, "id", settings.TUNING_TRAIN_PERCENT)
    ) as valid_df:
        stats = compute_grouped_moments(valid_df)
        validation, refit_model = tune_logistic(
            valid_df, stats, settings.TUNING_GRID, FOLDS, FOLDS, _short_fit
        )
    terms = (
        refit_model.terms(get_feature_names(valid_df), stats.over(FOLDS))
        if refit_model
        else []
    )
    return stats, validation, create_small_dataframe(run.spark, terms, TERM_SCHEMA)


def _load_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(
        catalog.customers(spark, data_dir), "id", settings.HOLDOUT_TRAIN_PERCENT
    )


def _split_sizes(stats: GroupedMoments) -> tuple[int, int]:
    return stats.over([TRAIN]).n_rows, stats.over([TEST]).n_rows


def _test_aucs(df: DataFrame, models: Sequence[LinearModel]) -> list[float | None]:
    return compute_aucs(held_out_rows(df), [model.log_odds() for model in models])
