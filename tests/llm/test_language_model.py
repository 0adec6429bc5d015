"""Tests for the language model against exact counts, numerical gradients and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from scorewright.llm import log_bilinear, queries
from scorewright.llm.language_model import (
    END_TOKEN,
    LanguageModelConfig,
    train_language_model,
)
from scorewright.llm.log_bilinear import ModelShape
from tests.llm import corpora

SHAPE = ModelShape(n_symbols=7, context=2, dimensions=3)
UNIGRAM = np.arange(1, 8) / 28


def tokens_of(text):
    return [*corpora.split_lowercase_words(text), END_TOKEN]


def unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), approx(
            score, rel=1e-10
        )


def random_parameters():
    return np.random.default_rng(0).normal(
        0, 0.7, len(SHAPE.initial_parameters(UNIGRAM))
    )


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    parameters = random_parameters()
    contexts = rng.integers(0, 8, (6, 2))
    targets = rng.integers(0, 7, 6)
    noise = rng.integers(0, 7, (2, 4))

    def compute_loss(theta):
        inputs, positions, outputs, biases = SHAPE.parts(theta)
        predicted = inputs[contexts].reshape(6, -1) @ positions
        logits = predicted @ outputs.T + biases - np.log(4 * UNIGRAM)
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 3, axis=0), axis=1)
        return (
            np.logaddexp(0, -logits[np.arange(6), targets]).sum()
            + np.logaddexp(0, noise_logits).sum()
        )

    steps = 1e-6 * np.eye(len(parameters))
    numerical = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    analytical = log_bilinear.nce_gradient(
        SHAPE, parameters, contexts, targets, noise, UNIGRAM
    )
    assert analytical == approx(numerical, abs=1e-6)


def test_symbol_probabilities_sum_to_one():
    contexts = np.tile([7, 2], (7, 1))
    targets = np.arange(7)
    log_probs = log_bilinear.log_probabilities(
        SHAPE, random_parameters(), contexts, targets
    )
    assert np.exp(log_probs).sum() == approx(1)


def test_contexts_do_not_cross_document_boundaries():
    contexts = SHAPE.contexts(np.array([1, 2, 3, 4, 5]), np.array([0, 3, 5]))
    assert contexts.tolist() == [[7, 7], [7, 1], [1, 2], [7, 7], [7, 4]]


def test_model_learns_word_order_and_normalizes_within_each_class(spark):
    rng = random.Random(0)
    slots = ["the a", "cat dog owl", "sees bites", "one some", "fish rats"]
    texts = [
        " ".join(rng.choice(slot.split()) for slot in slots * 10) for _ in range(2000)
    ]
    docs = corpora.table(spark, list(enumerate(texts)))
    model = train_language_model(
        docs, size=LanguageModelConfig(own_classes=6, shared_classes=64)
    )

    eval_rows = [(1, "a dog sees one fish"), (2, "fish one sees dog a")]
    forward, reverse = (
        model.score(corpora.table(spark, eval_rows)).sort("doc_id").collect()
    )
    assert forward.base_score == approx(reverse.base_score)
    assert forward.score > forward.base_score + 2 > reverse.score + 4

    words, counts = zip(*model.counts.select("word", "n_training").collect())
    classes = model.network.classes.of(pa.array(words))
    smoothed_counts = np.bincount(classes, np.add(counts, 0.1), 70)
    assert smoothed_counts + 0.1 * (np.arange(70) >= 6) == approx(
        model.network.class_sizes
    )


@pytest.mark.parametrize(
    "trained_below", [-4, -100], ids=["some rows train", "none trains"]
)
def test_scores_edge_case_rows_with_vocabulary_join(spark, trained_below):
    rows = corpora.EDGE_CASE_ROWS
    docs = corpora.table(spark, rows)
    config = LanguageModelConfig(inlined_words=3)
    model = train_language_model(docs, col("doc_id") < trained_below, size=config)
    actual = sorted(
        model.score(docs).collect(), key=lambda row: (str(row[:3]), row.base_score)
    )

    training_texts = [
        text
        for doc_id, text, _ in rows
        if doc_id is not None and doc_id < trained_below
    ]
    scores = unigram_scores([text for _, text, _ in rows], training_texts)
    expected = [(row[0], *metrics) for row, metrics in zip(rows, scores)]
    expected.sort(key=lambda row: (str(row[:3]), row[3].expected))
    assert [row[:4] for row in actual] == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_empty_input_returns_no_scores(spark):
    docs = corpora.table(spark, [])
    assert train_language_model(docs).score(docs).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir, documents
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in documents
    }
    training_texts = [
        text for doc_id, text in documents.items() if not is_held_out[doc_id]
    ]
    rows = queries.language_model_scores(spark, medium_dir).collect()

    assert {row.doc_id: row.held_out for row in rows} == is_held_out
    expected = unigram_scores([documents[row.doc_id] for row in rows], training_texts)
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in training_texts)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.25
