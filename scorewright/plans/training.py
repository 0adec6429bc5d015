"""Training plans that fit one model on all valid rows and return it as a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scorewright.frames import create_small_dataframe
from scorewright.functions.vectors import get_feature_names
from scorewright.models import trees
from scorewright.models.gaussian_bayes import PARAMETER_SCHEMA, GaussianBayes
from scorewright.models.linear import NO_PENALTY, TERM_SCHEMA, Penalty
from scorewright.models.logistic import DEFAULT_MAX_ITER, fit_logistic
from scorewright.models.multinomial_bayes import MultinomialBayes, count_totals
from scorewright.models.shared_fits import FitSpec, fit_together
from scorewright.models.sparse_newton import fit_softmax, fit_sparse
from scorewright.operators.balancing import balancing_weights
from scorewright.operators.compaction import features_in_use
from scorewright.operators.moments import compute_grouped_moments
from scorewright.operators.screening import valid_cached, valid_for_one_pass
from scorewright.operators.staging import stage_for_training
from scorewright.run import Run
from scorewright.settings import (
    ELASTIC_NET,
    LASSO,
    LONG_FIT_MAX_ITER,
    RIDGE,
    SHORT_FIT_MAX_ITER,
    SMOOTHING,
    SPARSE_ELASTIC_NET,
)
from scorewright.sources import catalog


def logistic_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit unregularized logistic regression for at most 100 iterations and return its terms."""
    return _fit_logistic_terms(
        Run(spark, "logistic_fit", output_dir), data_dir, NO_PENALTY, LONG_FIT_MAX_ITER
    )


def logistic_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge logistic regression and return its terms in standardized and original units."""
    return _fit_logistic_terms(
        Run(spark, "logistic_ridge", output_dir), data_dir, RIDGE
    )


def logistic_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit elastic-net logistic regression with an equal L1/L2 mix and return its terms."""
    return _fit_logistic_terms(
        Run(spark, "logistic_elastic_net", output_dir), data_dir, ELASTIC_NET
    )


def logistic_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit lasso logistic regression, which selects a subset of the standardized features."""
    train_df = _stage_customer_vectors(
        Run(spark, "logistic_lasso", output_dir), data_dir
    )
    model = fit_logistic(train_df, LASSO)
    moments = compute_grouped_moments(train_df).over()
    loss = model.mean_log_loss(train_df)
    intercept, weights = model.standardized(moments)
    return create_small_dataframe(
        spark,
        [
            (
                moments.n_rows,
                intercept,
                weights,
                model.n_nonzero,
                loss + LASSO.of(weights),
            )
        ],
        "n_rows bigint, intercept double, coefficients array<double>, n_nonzero int, "
        "objective double",
    )


def logistic_weighted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge logistic regression with class weights to compensate for class imbalance."""
    run = Run(spark, "logistic_weighted", output_dir)
    with valid_cached(run, catalog.customers(spark, data_dir)) as train_df:
        grouped_moments = compute_grouped_moments(train_df)
        class_weights = balancing_weights(*grouped_moments.class_counts())
        (model,) = fit_together(
            train_df, grouped_moments, [FitSpec(RIDGE, class_weights=class_weights)]
        )
        loss = model.mean_log_loss(train_df, class_weights)
    moments = grouped_moments.over()
    intercept, weights = model.standardized(moments)
    return create_small_dataframe(
        spark,
        [
            (
                moments.n_rows,
                class_weights.negative,
                intercept,
                weights,
                loss + RIDGE.of(weights),
            )
        ],
        "n_rows bigint, ratio double, intercept double, coefficients array<double>, "
        "objective double",
    )


def sparse_elastic_net(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a strongly regularized elastic-net model on LIBSVM data, reported in original units."""
    run = Run(spark, "sparse_elastic_net", output_dir)
    with features_in_use(run, catalog.usage_lines(spark, data_dir)) as (
        train_df,
        active_features,
    ):
        grouped_moments = compute_grouped_moments(train_df)
        model = fit_sparse(
            train_df, grouped_moments, SPARSE_ELASTIC_NET, SHORT_FIT_MAX_ITER
        )
        loss = model.mean_log_loss(train_df)
    moments = grouped_moments.over()
    objective = loss + SPARSE_ELASTIC_NET.of(model.coefficients * moments.std)
    fit_summary = (model.intercept, model.coefficients, model.n_nonzero, objective)
    result_df = create_small_dataframe(
        spark,
        [(moments.n_rows, active_features.width, *fit_summary)],
        "n_rows bigint, width int, intercept double, coefficients array<double>, n_nonzero int, "
        "objective double",
    )
    return active_features.widened(result_df, "coefficients")


def logistic_multinomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit softmax regression on LIBSVM data and return per-class intercepts and coefficients."""
    run = Run(spark, "logistic_multinomial", output_dir)
    with features_in_use(run, catalog.usage_lines(spark, data_dir)) as (
        train_df,
        active_features,
    ):
        grouped_moments = compute_grouped_moments(train_df)
        class_models = fit_softmax(
            train_df, grouped_moments, SPARSE_ELASTIC_NET, SHORT_FIT_MAX_ITER
        )
        loss = (class_models[1] - class_models[0]).mean_log_loss(train_df)
    std = grouped_moments.over().std
    objective = loss + sum(
        SPARSE_ELASTIC_NET.of(model.coefficients * std) for model in class_models
    )
    result_df = create_small_dataframe(
        spark,
        [
            (label, n_rows, model.intercept, model.coefficients, objective)
            for label, (n_rows, model) in enumerate(
                zip(grouped_moments.class_counts(), class_models)
            )
        ],
        "label int, n_rows bigint, intercept double, coefficients array<double>, objective double",
    )
    return active_features.widened(result_df, "coefficients")


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a Gini decision tree and return its nodes with thresholds in original units."""
    run = Run(spark, "decision_tree_nodes", output_dir)
    _, nodes = _train_tree_model(run, data_dir, trees.fit_tree)
    return create_small_dataframe(
        spark,
        [
            (
                node_no,
                feature,
                threshold,
                n_rows,
                round(label_sum),
                int(2 * label_sum > n_rows),
            )
            for _, node_no, feature, threshold, n_rows, label_sum in nodes
        ],
        "node_no int, feature string, threshold double, n_rows bigint, n_positive bigint, "
        "prediction int",
    )


def random_forest_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a ten-tree random forest and return its nodes with their bootstrap sample counts."""
    run = Run(spark, "random_forest_nodes", output_dir)
    _, nodes = _train_tree_model(run, data_dir, trees.fit_forest)
    return create_small_dataframe(
        spark,
        [node._replace(total=round(node.total)) for node in nodes],
        "tree_no int, node_no int, feature string, threshold double, n_drawn bigint, "
        "n_positive bigint",
    )


def boosted_trees_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ten gradient-boosted trees with logistic loss and return their nodes and weights."""
    run = Run(spark, "boosted_trees_nodes", output_dir)
    model, nodes = _train_tree_model(run, data_dir, trees.fit_boosted)
    tree_weights = model.treeWeights
    return create_small_dataframe(
        spark,
        [
            (
                node.tree_no,
                node.node_no,
                tree_weights[node.tree_no],
                node.feature,
                node.threshold,
                node.n_rows,
                node.total / node.n_rows if node.is_leaf else None,
            )
            for node in nodes
        ],
        "tree_no int, node_no int, tree_weight double, feature string, threshold double, "
        "n_rows bigint, leaf_value double",
    )


def gaussian_bayes_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Gaussian naive Bayes on standardized features and return priors, means and variances."""
    run = Run(spark, "gaussian_bayes_fit", output_dir)
    with valid_for_one_pass(run, catalog.customers(spark, data_dir)) as train_df:
        grouped_moments = compute_grouped_moments(train_df)
    model = GaussianBayes(grouped_moments.by_class(), scaling=grouped_moments.over())
    return create_small_dataframe(
        spark, model.parameters(get_feature_names(train_df)), PARAMETER_SCHEMA
    )


def multinomial_bayes_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit multinomial naive Bayes on sparse counts and return its priors and likelihoods."""
    run = Run(spark, "multinomial_bayes_fit", output_dir)
    with valid_for_one_pass(
        run, catalog.usage_lines(spark, data_dir, counts_only=True)
    ) as train_df:
        totals_df = run.save("totals", count_totals(train_df))
    return MultinomialBayes(totals_df).likelihoods(SMOOTHING)


def _stage_customer_vectors(run: Run, data_dir: str) -> DataFrame:
    return stage_for_training(run, catalog.customers(run.spark, data_dir))


def _fit_logistic_terms(
    run: Run, data_dir: str, penalty: Penalty, max_iter: int = DEFAULT_MAX_ITER
) -> DataFrame:
    train_df = _stage_customer_vectors(run, data_dir)
    model = fit_logistic(train_df, penalty, max_iter)
    terms = model.terms(
        get_feature_names(train_df), compute_grouped_moments(train_df).over()
    )
    return create_small_dataframe(run.spark, terms, TERM_SCHEMA)


def _train_tree_model(
    run: Run, data_dir: str, fit_fn: Callable[[DataFrame], trees.TreeModel]
) -> tuple[trees.TreeModel, list[trees.Node]]:
    train_df = _stage_customer_vectors(run, data_dir)
    model = fit_fn(trees.repartition_deterministically(train_df))
    return model, trees.save_and_list_nodes(run, model, get_feature_names(train_df))
