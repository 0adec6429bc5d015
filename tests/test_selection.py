"""Test hyperparameter tuning and model comparisons against a reference fit per candidate."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pytest import approx

from scorewright.models.shared_fits import FitSpec, fit_together
from scorewright.models.tuning import ValidationResult, penalty_grid
from scorewright.operators.moments import compute_grouped_moments
from scorewright.operators.screening import valid_cached
from scorewright.operators.splitting import FOLDS, parts_excluding, with_folds
from scorewright.plans import selection
from scorewright.settings import LASSO
from scorewright.sources import catalog
from tests import brute_force, made_up

GRID = [(0.05, 0.5), (0.01, 0.5), (0.05, 1.0), (0.01, 1.0)]
TOLERANCE = 1e-5


def test_penalty_grid_contains_all_combinations():
    assert penalty_grid([0.05, 0.01], [0.5, 1.0]) == GRID


def test_best_candidate_ignores_missing_folds_and_breaks_ties_by_lowest_index():
    validation = ValidationResult(
        {(0, 0): 0.6, (2, 1): 0.7 + 1e-12, (1, 0): 0.6, (1, 2): 0.8}
    )
    assert (validation.best, validation.mean_auc(1), validation.mean_auc(3)) == (
        1,
        0.7,
        None,
    )
    assert ValidationResult({}).best == 0


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_cross_validation_excludes_validation_fold_from_training(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train, _ = brute_force.customers(data_dir).split(70)
    trials = selection.cross_validate_logistic(spark, data_dir).toPandas()

    assert len(trials) == 12
    for trial in trials.itertuples():
        fit_set, validation_set = train.folds()[trial.fold]
        assert (trial.reg_param, trial.elastic_net) == GRID[trial.candidate]
        assert (trial.n_fit, trial.n_validation) == (
            len(fit_set.y),
            len(validation_set.y),
        )
        reference = brute_force.solve_logistic(fit_set, *GRID[trial.candidate])
        assert trial.auc == approx(reference.auc(validation_set), abs=TOLERANCE)
    mean_aucs = trials.groupby("candidate").auc.mean()
    assert trials.mean_auc.values == approx(mean_aucs[trials.candidate].values)
    assert list(trials.is_best) == list(trials.candidate == mean_aucs.round(9).idxmax())


def test_lasso_converges_in_ten_iterations_with_fewer_rows_than_features(
    spark, small_dir, run
):
    train, _ = brute_force.customers(small_dir).split(70)
    with valid_cached(
        run, with_folds(catalog.customers(spark, small_dir), "id", 70)
    ) as valid_df:
        fit_specs = [
            FitSpec(LASSO, parts_excluding(FOLDS, fold), max_iter=10) for fold in FOLDS
        ]
        models = fit_together(valid_df, compute_grouped_moments(valid_df), fit_specs)

    for model, (fit_set, _) in zip(models, train.folds()):
        loss = brute_force.log_loss(
            fit_set.x @ model.coefficients + model.intercept, fit_set.y
        )
        objective = loss + LASSO.of(
            model.coefficients * brute_force.sample_std(fit_set.x)
        )
        assert objective == approx(
            brute_force.solve_logistic(fit_set, *LASSO).objective, rel=1e-4
        )


def test_cross_validation_returns_null_auc_without_both_classes(
    spark, one_class_dir, unusable_dir
):
    for data_dir in (one_class_dir, unusable_dir):
        trials = selection.cross_validate_logistic(spark, data_dir).collect()
        assert [trial[-3:] for trial in trials] == [
            (None, None, i < 3) for i in range(12)
        ]


def test_train_validation_tuning_reports_test_auc_only_for_best_candidate(
    spark, odd_dir
):
    train, test = brute_force.customers(odd_dir).split(70)
    fit_set, validation_set = train.split(75, salt="tune")
    aucs = [
        brute_force.solve_logistic(fit_set, *penalty).auc(validation_set)
        for penalty in GRID
    ]
    best_idx = int(np.argmax(np.round(aucs, 9)))
    test_auc = approx(brute_force.solve_logistic(train, *GRID[best_idx]).auc(test))

    sizes = (len(fit_set.y), len(validation_set.y))
    assert selection.train_validation_tune(spark, odd_dir).collect() == [
        (
            i,
            *GRID[i],
            *sizes,
            approx(aucs[i]),
            i == best_idx,
            test_auc if i == best_idx else None,
        )
        for i in range(4)
    ]


def test_penalty_sweep(spark, odd_dir):
    train, test = brute_force.customers(odd_dir).split(60)
    rows = selection.penalty_sweep(spark, odd_dir).collect()

    assert [row[:3] for row in rows] == [
        ("none", 0, 0),
        ("ridge", 0.01, 0),
        ("lasso", 0.01, 1),
    ]
    for row in rows:
        reference = brute_force.solve_logistic(train, row.reg_param, row.elastic_net)
        n_nonzero = np.count_nonzero(reference.weights)
        assert row[3:] == (
            len(train.y),
            len(test.y),
            n_nonzero,
            approx(reference.auc(test)),
        )


def test_unpenalized_fit_handles_separable_data_and_duplicate_columns(spark, small_dir):
    assert all(
        0 < row.auc < 1 for row in selection.penalty_sweep(spark, small_dir).collect()
    )


def test_pca_sweep_matches_reference_fits_on_projected_data(spark, medium_dir):
    sample = brute_force.customers(medium_dir)
    variances, loadings = brute_force.components(sample.x)
    numerical_rank = np.sum(variances >= 1e-12 * variances[0])
    rows = selection.pca_sweep(spark, medium_dir).collect()

    assert [row.k for row in rows] == [3, 100, 200, 300]
    for row in rows:
        train, test = sample.times(loadings[:, : min(row.k, numerical_rank)]).split(60)
        assert (row.n_train, row.n_test) == (len(train.y), len(test.y))
        assert row.variance_share == approx(
            variances[: row.k].sum() / variances.sum(), rel=1e-12
        )
        assert row.auc == approx(
            brute_force.solve_logistic(train, 0.001, 0).auc(test), abs=TOLERANCE
        )


def test_pca_scaling_comparison_matches_reference_fits_on_projected_data(
    spark, odd_dir
):
    sample = brute_force.customers(odd_dir)
    rows = selection.pca_scaling_comparison(spark, odd_dir).collect()

    assert [row.scaled for row in rows] == [False, True]
    for row, x in zip(rows, (sample.x, brute_force.standardize(sample.x))):
        variances, loadings = brute_force.components(x)
        train, test = sample._replace(x=x @ loadings[:, :3]).split(60)
        assert row.variance_share == approx(
            variances[:3].sum() / variances.sum(), rel=1e-9
        )
        assert row.auc == approx(brute_force.solve_logistic(train, 0.001, 0).auc(test))


def test_standardized_pca_is_scale_invariant(spark, odd_dir, tmp_path):
    table = made_up.edge_case_tables()["satisfaction"]
    table = table.set_column(4, "f004", pc.multiply(table["f004"], 1e9))
    rescaled_dir = made_up.write_tables(tmp_path, {"satisfaction": table})

    _, original = selection.pca_scaling_comparison(spark, odd_dir).collect()
    _, rescaled = selection.pca_scaling_comparison(spark, rescaled_dir).collect()
    assert rescaled[1:] == approx(original[1:])


def test_class_weights_reduce_false_negatives_and_increase_false_positives(
    spark, medium_dir
):
    train, test = brute_force.customers(medium_dir).split(60)
    ratio = train.y.mean() + 0.03
    unweighted, weighted = selection.class_weight_comparison(
        spark, medium_dir
    ).collect()

    for row, weights in (
        (unweighted, None),
        (weighted, np.where(train.y, 1 - ratio, ratio)),
    ):
        reference = brute_force.solve_logistic(train, 0.01, 0, weights)
        assert row[:3] == (weights is not None, approx(ratio), len(test.y))
        assert row.auc == approx(reference.auc(test), abs=TOLERANCE)
        assert row[4:] == brute_force.confusion(reference.log_odds(test), test.y)
    assert weighted.fn < unweighted.fn and weighted.fp > unweighted.fp


def test_all_classifiers_have_holdout_auc_above_chance(spark, medium_dir):
    train, test = brute_force.customers(medium_dir).split(60)
    rows = selection.compare_classifiers(spark, medium_dir).sort("place").collect()

    assert {row.model for row in rows} == {
        "logistic",
        "tree",
        "forest",
        "boosted",
        "bayes",
    }
    assert {(row.n_train, row.n_test) for row in rows} == {(len(train.y), len(test.y))}
    assert [row.place for row in rows] == [1, 2, 3, 4, 5]
    aucs = [row.auc for row in rows]
    assert aucs == sorted(aucs, reverse=True) and aucs[0] > 0.7 and aucs[-1] > 0.5


def test_all_classifiers_exceed_min_auc_on_twenty_thousand_rows(spark, large_dir):
    min_aucs = {
        "logistic": 0.79,
        "boosted": 0.79,
        "forest": 0.6,
        "tree": 0.55,
        "bayes": 0.55,
    }
    aucs = dict(
        selection.compare_classifiers(spark, large_dir).select("model", "auc").collect()
    )
    assert all(aucs[family] > min_auc for family, min_auc in min_aucs.items())
