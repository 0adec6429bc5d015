"""Tests for the ordinal toxicity model against its optimality conditions and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64
from pytest import approx

from scorewright.llm import queries, toxicity
from scorewright.llm.ordinal import SparseRows, fit_ordinal, log_loss
from scorewright.llm.toxicity import LASSO, RIDGE, fit_toxicity, extract_text_features
from scorewright.sources.catalog import read_table
from tests.llm import corpora

# Synthetic insults, keyed by toxicity grade.
INSULTS = {0: "", 1: "blergh", 2: "blergh snarkle", 5: "blergh snarkle grobnik"}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def test_fit_minimizes_penalized_loss_and_recovers_true_parameters():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 4)) * (rng.random((4000, 4)) < 0.6)
    levels = np.searchsorted(
        [-1.0, 0.5, 2.0], x @ [2.0, -1.0, 0.0, 0.5] + rng.logistic(size=4000)
    )
    weights, thresholds = fit_ordinal(
        SparseRows(*np.nonzero(x), x[x != 0]), 4, levels, 30.0, 1.0
    )

    def objective(theta):
        cumulative_probs = 1 / (1 + np.exp((x @ theta[:4])[:, np.newaxis] - theta[4:]))
        probabilities = np.diff(cumulative_probs, prepend=0, append=1)[
            np.arange(len(x)), levels
        ]
        return -np.log(probabilities).sum() + np.sum(
            30 * np.abs(theta[:4]) + theta[:4] ** 2 / 2
        )

    parameters = np.append(weights, thresholds)
    assert parameters == approx([2, -1, 0, 0.5, -1, 0.5, 2], abs=0.2)
    steps = 1e-3 * np.vstack([np.eye(7), -np.eye(7)])
    assert all(objective(parameters + step) > objective(parameters) for step in steps)


def test_hessian_matches_finite_differences_with_missing_grade():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 2))
    levels = rng.integers(0, 3, 50)
    matrix = SparseRows(*np.nonzero(x), x.ravel())
    parameters = np.array([0.5, -1.0, -1.0, 0.2, 1.5])

    def compute_derivatives(theta):
        return log_loss(matrix, levels, theta[:2], theta[2:])

    steps = 1e-6 * np.eye(5)
    gradient_diffs = [
        compute_derivatives(parameters + step)[1]
        - compute_derivatives(parameters - step)[1]
        for step in steps
    ]
    assert compute_derivatives(parameters)[2] == approx(
        np.array(gradient_diffs) / 2e-6, abs=1e-6
    )


@pytest.mark.parametrize("max_broadcast_rows", [2**18, 0])
def test_fit_uses_all_labelled_documents(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    doc_id = col("doc_id")
    ids = spark.range(30_011).toDF("doc_id")
    docs = ids.withColumn("text", when(doc_id % 5 == 0, INSULTS[1]).otherwise("hello"))
    # Assign the highest grade to the few IDs that hash-based sampling would select last.
    has_high_hash = xxhash64(doc_id) > int(0.99 * 2**63)
    grade = (
        when(has_high_hash, 2)
        .when((doc_id % 10 == 0) | (doc_id % 97 == 0), 1)
        .otherwise(0)
    )
    model = fit_toxicity(docs, ids.withColumn("grade", grade))

    full_table = docs.withColumn("grade", grade).toArrow()
    rows, columns, values = extract_text_features(full_table["text"].combine_chunks())
    features, columns = np.unique(columns, return_inverse=True)
    matrix = SparseRows(rows, columns, values)
    levels = full_table["grade"].to_numpy()
    weights, thresholds = fit_ordinal(matrix, len(features), levels, LASSO, RIDGE)
    assert list(model.grades) == [0, 1, 2] and list(model.features) == list(features)
    assert model.weights == approx(weights, abs=1e-5)
    assert model.thresholds == approx(thresholds, abs=1e-5)


def test_predicts_grade_and_severity_on_held_out_documents(spark):
    grades = [list(INSULTS)[doc_id % 4] for doc_id in range(600)]
    rows = [
        (doc_id, f"{corpora.generate_text(doc_id, 40)} {INSULTS[grade]}!")
        for doc_id, grade in enumerate(grades)
    ]
    docs = corpora.table(spark, rows)
    model = fit_toxicity(
        docs, make_labels_df(spark, list(enumerate(grades[:400]))), max_rows=300
    )
    predictions = model.grade(docs.where("doc_id >= 400")).sort("doc_id").collect()

    assert list(model.grades) == list(INSULTS) and all(np.diff(model.thresholds) > 0)
    assert (
        np.mean([row.grade == grade for row, grade in zip(predictions, grades[400:])])
        > 0.97
    )
    assert (
        np.mean(
            [abs(row.severity - grade) for row, grade in zip(predictions, grades[400:])]
        )
        < 0.1
    )
    assert all(
        row.toxic == (row.toxic_probability > 0.5) == (row.grade > 0)
        for row in predictions
    )


def test_toxicity_depends_on_insult_density_regardless_of_length(spark):
    def make_text(seed, n_words, n_insults):
        return f"{corpora.generate_text(seed, n_words)} {' '.join([INSULTS[1]] * n_insults)}"

    short_docs = corpora.table(
        spark,
        [
            (doc_id, make_text(doc_id, 100, 2 * (doc_id % 4 == 0)))
            for doc_id in range(200)
        ],
    )
    model = fit_toxicity(
        short_docs,
        make_labels_df(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
        ),
    )
    long_docs = corpora.table(
        spark,
        [(1, make_text("tirade", 50_000, 1000)), (2, make_text("novel", 50_000, 2))],
    )
    assert [row.doc_id for row in model.drop_toxic(long_docs).collect()] == [2]


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (doc_id, f"{corpora.generate_text(doc_id, 30)} {INSULTS[doc_id % 4 == 0]}", "a")
        for doc_id in range(80)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(80)]
    labels += [
        (None, 1),
        (3, None),
        (4, 0),
        (999, 2),
        *((-doc_id, 0) for doc_id in range(1, 10)),
    ]
    docs = corpora.table(spark, rows + corpora.EDGE_CASE_ROWS)
    model = fit_toxicity(docs, make_labels_df(spark, labels))
    filtered = model.drop_toxic(docs)

    non_toxic_rows = [row for row in rows if row[0] % 4] + corpora.EDGE_CASE_ROWS
    assert filtered.columns == docs.columns
    assert [row[:3] for row in filtered.collect()] == non_toxic_rows
    assert model.grade(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(-4, 0)], 0), ([(-4, 2), (-8, 2)], 2)]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = corpora.table(spark, corpora.EDGE_CASE_ROWS)
    predictions = fit_toxicity(docs, make_labels_df(spark, labels)).grade(docs)
    assert set(predictions.select("severity", "grade", "toxic").collect()) == {
        (grade, grade, grade > 0)
    }


def test_predicts_base_rate_when_labelled_texts_share_no_features(spark):
    docs = corpora.table(spark, [(1, None), (2, ""), (3, "a"), (4, "b")])
    model = fit_toxicity(docs, make_labels_df(spark, [(1, 0), (2, 0), (3, 0), (4, 1)]))
    assert [row.severity for row in model.grade(docs).collect()] == approx([0.25] * 4)


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_toxicity(docs, labels.where(~is_held_out), grade_col="toxic")
    ground_truth = labels.where(is_held_out).selectExpr(
        "doc_id", "toxic = 1 as is_toxic"
    )
    counts = (
        model.grade(docs.join(ground_truth, "doc_id"))
        .groupBy("is_toxic", "toxic")
        .count()
        .collect()
    )
    confusion_matrix = {
        (actual, predicted): count for actual, predicted, count in counts
    }
    assert confusion_matrix[True, True] > 0.9 * (
        confusion_matrix[True, True] + confusion_matrix.get((True, False), 0)
    )
    assert (
        confusion_matrix.get((False, True), 0) < 0.01 * confusion_matrix[False, False]
    )


def test_every_document_is_graded(spark, medium_dir, documents):
    rows = queries.toxicity_grades(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(0 <= row.toxic_probability <= row.severity + 1e-12 <= 2 for row in rows)
    assert 0.05 < np.mean([row.toxic for row in rows]) < 0.15
