"""Decontamination tests using injected leaks and exhaustive search. All items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewright.llm import decontamination, latent, queries
from scorewright.llm.decontamination import (
    LeakDetectionConfig,
    common_subsequence_length,
)
from scorewright.llm.words import terms
from scorewright.operators import lookup
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, generate_text


def make_benchmark_df(spark, rows):
    padded_rows = [(*row, None)[:3] for row in rows]
    return spark.createDataFrame(
        padded_rows, "item_id long, text string, answer string"
    )


def embed_in_random_text(seed, text):
    return f"{generate_text(f'before {seed}', seed % 37)} {text} {generate_text(f'after {seed}', seed % 23)}"


def paraphrase(text, seed):
    """Replace a fifth of the words, insert filler words, and change the case and punctuation."""
    rng = random.Random(seed)
    words = replace_random_words(text, len(text.split()) // 5, seed).split()
    for _ in range(len(words) // 6):
        words.insert(rng.randrange(len(words)), "indeed,")
    return " ".join(words).title()


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length_matches_dynamic_programming(first, second):
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            table[i + 1, j + 1] = max(
                table[i, j] + (a == b), table[i, j + 1], table[i + 1, j]
            )
    assert common_subsequence_length(first, second) == table[-1, -1]


def test_randomized_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    dense = rng.random((300, 6)) ** 4 @ rng.random((6, 80)) ** 4 + 0.001 * rng.random(
        (300, 80)
    )
    sparse_batch = latent.to_sparse_batch(
        np.tile(np.arange(1, 81, dtype=np.int32), (300, 1)), dense
    )
    matrix_df = spark.createDataFrame(pa.table(sparse_batch)).repartition(3)
    values, vectors = latent.randomized_svd(matrix_df, 81, rank=4)

    _, exact_values, exact_vectors = np.linalg.svd(dense)
    assert values == pytest.approx(exact_values[:4])
    assert np.abs(exact_vectors[:4] @ vectors[1:]) == pytest.approx(np.eye(4), abs=1e-6)


@pytest.mark.parametrize(
    "rules",
    [LeakDetectionConfig(), LeakDetectionConfig(block_bytes=150_000, rank=32)],
    ids=["default", "blocks"],
)
def test_paraphrase_recall_with_more_items_than_dimensions(spark, rules):
    items = [(key, generate_text(f"item {key}", 12 + key % 50)) for key in range(1000)]
    rows = [
        (key, embed_in_random_text(key, paraphrase(text, key)))
        for key, text in items[:300]
    ]
    rows += [(key, embed_in_random_text(key, text)) for key, text in items[300:500]]
    rows += [(key, " ".join(reversed(text.split()))) for key, text in items[500:600]]
    rows += [
        (key, replace_random_words(text, len(text.split()) // 2, key))
        for key, text in items[600:700]
    ]
    rows += [(key, generate_text(key, 300)) for key in range(700, 900)]
    docs_df = corpora.table(spark, rows)
    leaks_df = decontamination.find_leaks(
        docs_df, make_benchmark_df(spark, items), rules
    )
    detected_pairs = {(leak.doc_id, leak.item_id) for leak in leaks_df.collect()}

    assert (
        {(key, key) for key in range(300, 500)}
        <= detected_pairs
        <= {(key, key) for key in range(500)}
    )
    assert len(detected_pairs) >= 0.99 * 500


def test_merged_partition_sketches_match_full_svd():
    rng = np.random.default_rng(0)
    columns = np.array([rng.permutation(40)[:8] for _ in range(500)], np.int32)
    weights = rng.random(columns.shape, np.float32)
    dense = np.zeros((500, 40))
    np.put_along_axis(dense, columns, weights * (columns > 0), axis=1)
    projection = np.vstack([np.zeros(39), np.linalg.qr(rng.random((39, 39))).Q]).astype(
        np.float32
    )
    partitions = (slice(0, 0), slice(0, 3), slice(3, 500))
    sketch = sum(
        latent.compute_sketch(columns[part], weights[part], projection)
        for part in partitions
    )

    assert sketch == pytest.approx(dense.T @ dense @ projection, abs=1e-3)
    dot_products = np.linalg.svd(dense).Vh[:4] @ latent.basis_from_sketch(
        projection, sketch, rank=4
    )
    assert np.abs(dot_products) == pytest.approx(np.eye(4), abs=1e-3)


@pytest.mark.parametrize(
    "operator", [decontamination.flag_leaks, decontamination.drop_leaks]
)
def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch, operator):
    item = generate_text("item", 12)
    captured_searches = []
    texts = [f"{word} " * 8000 for word in item.split() * 3]
    docs_df = corpora.table(spark, list(enumerate(texts)))

    def partial_spy(function, searches, idf):
        captured_searches.extend(searches)
        return lambda texts: function(searches, idf, texts)

    monkeypatch.setattr(decontamination, "partial", partial_spy)
    operator(
        docs_df, make_benchmark_df(spark, [(1, item)]), LeakDetectionConfig(rank=1)
    )
    (latent_space,) = captured_searches
    idf, _ = latent.compute_idf(docs_df.select("text"))
    passages = latent.Passages.windows(terms(pa.array([item, *texts])))
    dense = np.zeros((len(passages.texts), len(latent_space.basis)))
    indices = (
        np.arange(len(dense))[:, np.newaxis],
        latent_space.columns[passages.buckets],
    )
    np.add.at(dense, indices, passages.tf_idf(idf))
    dense[1:] /= np.sqrt(len(dense) - 1)

    exact_vector = np.linalg.svd(dense, full_matrices=False).Vh[0]
    assert np.abs(latent_space.basis[:, 0]) == pytest.approx(
        np.abs(exact_vector), abs=1e-4
    )


def test_detected_leaks_are_independent_of_blocks_per_pass(spark):
    items = [(key, generate_text(f"item {key}", 20)) for key in range(20)]
    rows = [
        (key, f"{items[key][1]} {generate_text(key, 50)} {items[19 - key][1]}")
        for key in range(10)
    ]
    docs_df = corpora.table(spark, rows + corpora.EDGE_CASE_ROWS)
    benchmark_df = make_benchmark_df(spark, items)

    def collect_leaks(blocks_per_pass):
        config = LeakDetectionConfig(block_bytes=1000, blocks_per_pass=blocks_per_pass)
        return sorted(
            decontamination.find_leaks(docs_df, benchmark_df, config).collect()
        )

    leaks = collect_leaks(blocks_per_pass=2)
    assert [leak[:2] for leak in leaks] == [
        (i, item_id) for i in range(10) for item_id in (i, 19 - i)
    ]
    assert leaks == collect_leaks(blocks_per_pass=1)


def test_fuzzy_match_requires_answer_but_long_item_excerpt_does_not(spark):
    words = generate_text("question", 30).split()
    long_item = generate_text("long item", 900)
    fuzzy_text = " ".join(
        "other" if i % 3 == 2 else word for i, word in enumerate(words)
    )
    rows = [
        (1, f"{fuzzy_text}? It is Forty-Two."),
        (2, f"{fuzzy_text}? It is nine."),
        (3, long_item[2000:2700]),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(7, " ".join(words), "forty two"), (8, long_item)]
    )
    leaks_df = decontamination.find_leaks(
        corpora.table(spark, rows), benchmark_df, answer_col="answer"
    )
    actual = (
        leaks_df.select("doc_id", "item_id", "lcs_share", "answer_found")
        .sort("doc_id")
        .collect()
    )
    assert actual == [(1, 7, pytest.approx(2 / 3), True), (3, 8, 1.0, False)]


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1], ids=["broadcast", "salted"])
def test_drop_leaks_handles_edge_case_documents_and_items(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, generate_text("repeated", 20)),
        (5, generate_text("no id", 20)),
    ]
    items += [(6, generate_text("long", 30_000)[-150:])] * 2
    docs_df = corpora.table(spark, corpora.EDGE_CASE_ROWS)
    clean_df = decontamination.drop_leaks(docs_df, make_benchmark_df(spark, items))

    expected = [
        row for i, row in enumerate(corpora.EDGE_CASE_ROWS) if i not in (6, 7, 8, 11)
    ]
    assert clean_df.columns == docs_df.columns
    assert corpora.sort_rows(
        row[:3] for row in clean_df.collect()
    ) == corpora.sort_rows(expected)


def test_flag_leaks_handles_empty_tables(spark):
    docs_df = corpora.table(spark, corpora.EDGE_CASE_ROWS)
    items_df = make_benchmark_df(spark, [(1, generate_text(1, 20))])
    flags = (
        decontamination.flag_leaks(docs_df, items_df.limit(0))
        .select("contaminated")
        .collect()
    )
    assert flags == [(False,)] * len(corpora.EDGE_CASE_ROWS)
    assert decontamination.flag_leaks(docs_df.limit(0), items_df).collect() == []


def test_flags_match_exhaustive_search_for_all_documents(spark, medium_dir, documents):
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    expected = {
        doc_id: sum(item.casefold() in casefolded_text for item in items)
        for doc_id, casefolded_text in zip(
            documents, map(str.casefold, documents.values())
        )
    }
    rows = queries.benchmark_leaks(spark, medium_dir).collect()
    assert any(expected.values())
    assert {row.doc_id: row.n_leaked_items for row in rows} == expected
    assert all(row.contaminated == (row.n_leaked_items > 0) for row in rows)
