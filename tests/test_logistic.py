"""Test logistic models against reference solutions from an independent solver."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from scorewright import UnusableDataError
from scorewright.models import newton, tuning
from scorewright.models.linear import Penalty
from scorewright.plans import scoring, selection, training
from tests import brute_force, made_up


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "odd_dir"])
def sparse_dir(request):
    return request.getfixturevalue(request.param)


def assert_terms_match(terms_df, sample, reference):
    terms_df = terms_df.toPandas()
    feature_names = [f"f{number:03d}" for number in range(1, sample.x.shape[1] + 1)]
    assert list(terms_df.term) == ["intercept", *feature_names]
    standardized = terms_df.coefficient.values
    raw = terms_df.raw_coefficient.values
    assert standardized == approx([reference.intercept, *reference.weights], abs=5e-4)
    log_odds = brute_force.standardize(sample.x) @ standardized[1:] + standardized[0]
    assert sample.x @ raw[1:] + raw[0] == approx(log_odds, abs=1e-8)
    is_constant = brute_force.sample_std(sample.x) == 0
    assert not raw[1:][is_constant].any() and not standardized[1:][is_constant].any()


def test_ridge_raw_and_standardized_coefficients_match_reference(spark, data_dir):
    sample = brute_force.customers(data_dir)
    reference = brute_force.solve_logistic(sample, 0.01, 0.0)
    assert_terms_match(training.logistic_ridge(spark, data_dir), sample, reference)


@pytest.mark.parametrize(
    ("query", "penalty"),
    [(training.logistic_fit, (0.0, 0.0)), (training.logistic_elastic_net, (0.01, 0.5))],
)
def test_unpenalized_and_elastic_net_fits_match_reference(
    spark, odd_dir, query, penalty
):
    sample = brute_force.customers(odd_dir)
    assert_terms_match(
        query(spark, odd_dir), sample, brute_force.solve_logistic(sample, *penalty)
    )


def test_best_model_is_refitted_on_full_training_set(spark, odd_dir):
    train, _ = brute_force.customers(odd_dir).split(70)
    terms_df = selection.best_model(spark, odd_dir)
    cv_aucs = {
        params: np.mean(
            [
                brute_force.solve_logistic(fit, *params).auc(val)
                for fit, val in train.folds()
            ]
        )
        for params in [(0.05, 0.5), (0.01, 0.5), (0.05, 1.0), (0.01, 1.0)]
    }
    best_params = max(cv_aucs, key=lambda params: round(cv_aucs[params], 9))
    selected = terms_df.select("reg_param", "elastic_net", "cv_auc").first()
    assert selected == (*best_params, approx(cv_aucs[best_params]))
    assert_terms_match(terms_df, train, brute_force.solve_logistic(train, *best_params))


def test_lasso_converges_and_zeroes_weak_features(spark, data_dir):
    sample = brute_force.customers(data_dir)
    reference = brute_force.solve_logistic(sample, 0.01, 1.0)
    z = brute_force.standardize(sample.x)
    (fit,) = training.logistic_lasso(spark, data_dir).collect()
    weights = np.array(fit.coefficients)

    loss = brute_force.log_loss(z @ weights + fit.intercept, sample.y)
    assert fit.objective == approx(
        loss + brute_force.penalty(weights, 0.01, 1.0), rel=1e-9
    )
    assert fit.objective == approx(reference.objective, rel=1e-8)
    gradient = (brute_force.sigmoid(reference.log_odds(sample)) - sample.y) @ z / len(z)
    assert not weights[np.abs(gradient) < 0.009].any()
    assert (fit.n_rows, fit.n_nonzero) == (len(z), np.count_nonzero(weights))


def test_class_weights_apply_to_loss_but_not_scaling(spark, data_dir):
    sample = brute_force.customers(data_dir)
    ratio = sample.y.mean() + 0.03
    reference = brute_force.solve_logistic(
        sample, 0.01, 0.0, np.where(sample.y, 1 - ratio, ratio)
    )
    (fit,) = training.logistic_weighted(spark, data_dir).collect()

    assert (fit.n_rows, fit.ratio) == (len(sample.y), approx(ratio))
    assert fit.intercept == approx(reference.intercept, abs=1e-6)
    assert fit.coefficients == approx(reference.weights, abs=1e-6)
    assert fit.objective == approx(reference.objective, rel=1e-9)
    assert not np.array(fit.coefficients)[brute_force.sample_std(sample.x) == 0].any()


def test_sparse_elastic_net_converges_in_ten_iterations(spark, sparse_dir):
    sample = brute_force.usage(sparse_dir)
    (fit,) = training.sparse_elastic_net(spark, sparse_dir).collect()
    weights = fit.coefficients * brute_force.sample_std(sample.x)

    assert (fit.n_rows, fit.width, fit.n_nonzero) == (
        *sample.x.shape,
        np.count_nonzero(weights),
    )
    loss = brute_force.log_loss(sample.x @ fit.coefficients + fit.intercept, sample.y)
    assert fit.objective == approx(
        loss + brute_force.penalty(weights, 0.3, 0.8), rel=1e-10
    )
    assert fit.objective == approx(
        brute_force.solve_logistic(sample, 0.3, 0.8).objective, rel=1e-10
    )


def test_softmax_satisfies_optimality_conditions(spark, sparse_dir):
    sample = brute_force.usage(sparse_dir)
    fit = training.logistic_multinomial(spark, sparse_dir).toPandas()
    coefficients = np.stack(fit.coefficients)
    weights = coefficients * brute_force.sample_std(sample.x)
    exp_logits = np.exp(sample.x @ coefficients.T + fit.intercept.values)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    one_hot = np.eye(2)[sample.y.astype(int)]

    assert list(fit.n_rows) == list(one_hot.sum(axis=0)) and fit.intercept.sum() == 0
    objective = -np.log(probs[one_hot == 1]).mean() + brute_force.penalty(
        weights, 0.3, 0.8
    )
    assert list(fit.objective) == approx([objective] * 2, rel=1e-10)
    residuals = (probs - one_hot).T / len(one_hot)
    gradient = residuals @ brute_force.standardize(sample.x) + 0.06 * weights
    assert residuals.sum(axis=1) == approx(0, abs=1e-7)
    assert np.abs(gradient).max() <= 0.24 + 1e-7
    assert gradient[weights != 0] == approx(
        -0.24 * np.sign(weights[weights != 0]), abs=1e-7
    )


def test_saved_model_scores_feed_with_training_scaling(spark, data_dir, tmp_path):
    reference = brute_force.solve_logistic(brute_force.customers(data_dir), 0.01, 0.0)
    feed = pq.read_table(f"{data_dir}/customer_feed.parquet").to_pandas()
    feed = feed.drop_duplicates("snapshot_id").sort_values("snapshot_id")
    x = feed.filter(regex=r"^f\d+$").to_numpy(float)
    is_complete = np.isfinite(x).all(axis=1)
    log_odds = reference.log_odds(brute_force.Sample(None, None, x[is_complete], None))

    scores = (
        scoring.fit_save_score(spark, data_dir, str(tmp_path))
        .sort("snapshot_id")
        .toPandas()
    )
    assert list(scores.id) == list(feed.id)
    assert scores[~is_complete][["probability", "prediction"]].isna().all(axis=None)
    valid_scores = scores[is_complete]
    assert valid_scores.probability.values == approx(
        brute_force.sigmoid(log_odds), abs=1e-3
    )
    assert (valid_scores.prediction == (valid_scores.probability > 0.5)).all()
    assert (
        len(PipelineModel.load(str(tmp_path / "model")).stages[0].getInputCols())
        == x.shape[1]
    )


@pytest.mark.parametrize(
    "query",
    [
        training.logistic_ridge,
        training.logistic_weighted,
        training.sparse_elastic_net,
        training.decision_tree_nodes,
        training.boosted_trees_nodes,
        scoring.fit_save_score,
        selection.penalty_sweep,
        selection.train_validation_tune,
        selection.compare_classifiers,
    ],
)
def test_training_requires_both_classes(spark, one_class_dir, unusable_dir, query):
    for data_dir in (one_class_dir, unusable_dir):
        with pytest.raises(UnusableDataError, match="both classes|labelled row"):
            query(spark, data_dir)


def test_rejects_negative_class_weights(spark, tmp_path):
    rows = [(key, key, 0, 0, 0.0, 0.0, 0.0, int(key > 0)) for key in range(100)]
    data_dir = made_up.write_tables(
        tmp_path, {"satisfaction": made_up.satisfaction(rows)}
    )
    with pytest.raises(UnusableDataError, match="negative"):
        training.logistic_weighted(spark, data_dir)


def run_to_convergence(loss_fn, x0, penalty):
    optimizer = newton.ProximalNewtonOptimizer(
        x0, loss_fn(x0)[1], penalty, max_steps=200
    )
    while not optimizer.done:
        loss, gradient, hessian = loss_fn(optimizer.point)
        optimizer.advance(
            loss, gradient, hessian[np.ix_(optimizer.free, optimizer.free)]
        )
    return optimizer.point


def test_newton_optimizer_backtracks_when_full_steps_diverge():
    def loss_fn(point):
        root = np.sqrt(1 + (point - 5) ** 2)
        return root.sum(), (point - 5) / root, np.diag(root**-3)

    assert run_to_convergence(loss_fn, np.zeros(2), Penalty(0.0, 0.0)) == approx([5, 5])


def test_newton_optimizer_regularizes_all_terms_except_intercept():
    target = np.linspace(-4, 4, 9)

    def loss_fn(point):
        return np.sum((point - target) ** 2) / 2, point - target, np.eye(9)

    expected = [-4, -1.5, -0.5, 0, 0, 0, 0.5, 1.5, 2.5]
    assert run_to_convergence(loss_fn, np.zeros(9), Penalty(1.5, 1.0)) == approx(
        expected
    )


def test_thousands_of_identical_features_get_equal_coefficients(spark, tmp_path):
    dense_line = "1 " + " ".join(f"{index}:1" for index in range(1, 12_001))
    lines = made_up.line_table(["0", dense_line] * 10)
    data_dir = made_up.write_tables(tmp_path, {"sparse_lines": lines})
    (fit,) = training.sparse_elastic_net(spark, data_dir).collect()
    assert (fit.n_nonzero, fit.objective) == (12_000, approx(0.558164, abs=1e-6))
    assert min(fit.coefficients) == approx(max(fit.coefficients))


def test_tuning_refits_only_best_candidate(spark, odd_dir, monkeypatch):
    fit_specs = []
    original_fit_together = tuning.fit_together

    def spy_fit_together(rows, moments, fits):
        fit_specs.extend(fits)
        return original_fit_together(rows, moments, fits)

    monkeypatch.setattr(tuning, "fit_together", spy_fit_together)
    best = selection.train_validation_tune(spark, odd_dir).where("is_best").first()
    assert len(fit_specs) == 5 and fit_specs[-1].penalty == (
        best.reg_param,
        best.elastic_net,
    )
