"""Tests for the Jaccard join against a brute-force baseline, and for its signature guarantee."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorewright.llm import jaccard_join, neighbourhoods, queries, queries_sql
from scorewright.llm.components import connected_components
from scorewright.llm.jaccard_join import SimilarityConfig
from scorewright.llm.partenum import PARTS, SignatureScheme
from scorewright.llm.ragged import lengths_to_offsets
from scorewright.operators import lookup
from tests.comparison import assert_matches_sql
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, generate_text


def shingles(text, size):
    words = corpora.split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def brute_force_links(rows, similarity):
    """Return each row's shingle set and the row index pairs that meet the Jaccard threshold."""
    shingle_sets = [
        shingles(text, similarity.shingle_words) - {()} for _, text, *_ in rows
    ]
    threshold = Fraction(str(similarity.threshold))
    return shingle_sets, [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and (overlap := len(left & right))
        >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force_classes(rows, similarity=SimilarityConfig()):
    shingle_sets, edges = brute_force_links(rows, similarity)
    clusters = [{i} for i in range(len(rows))]
    for a, b in edges:
        merged = clusters[a] | clusters[b]
        for i in merged:
            clusters[i] = merged
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def make_similarity_clusters():
    """Build duplicates, a loose cluster, a chain, borderline sizes, short texts and boilerplate."""
    base = generate_text("base", 150)
    words = generate_text("long", 400).split()
    footer = generate_text("footer", 80)
    texts = [base, base.upper(), base.replace(" ", " \n"), "É a", "é a", "é A", "a é"]
    texts += [replace_random_words(base, seed % 9, seed) for seed in range(120)]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        " ".join(words[::-1][:size])
        for size in (1, 4, 5, 6, 7, 8, 9, 44, 54, 67, 104, 129)
    ]
    texts += [f"{generate_text(seed, seed)} {footer}" for seed in range(5, 45)]
    ids = random.Random(0).sample(range(1000), len(texts))
    return list(zip(ids, texts))


def make_near_duplicates():
    """Build a base text, its prefix, edited copies and texts that match only the prefix.

    The last row is a near-duplicate of one of the edited copies.
    """
    base = generate_text("base", 150)
    prefix = " ".join(base.split()[:128])
    texts = [
        base,
        prefix,
        *(replace_random_words(base, 1 + seed % 6, seed) for seed in range(300)),
    ]
    texts += [f"{prefix} {generate_text(seed, 22)}" for seed in range(40)]
    return list(enumerate([*texts, replace_random_words(texts[7], 1, seed=-1)]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 400),
    st.sampled_from([".5", ".8", ".9", "1"]),
    st.randoms(),
    st.booleans(),
)
def test_signature_overlap_of_similar_sets_exceeds_spare_count(
    n_shared, threshold, rng, worst_case
):
    scheme = SignatureScheme(Fraction(threshold))
    n_different = int(scheme.max_difference(n_shared))
    n_left = rng.randint(0, n_different)
    sizes = np.array([n_shared + n_left, n_shared + n_different - n_left])
    entries = scheme.entries(sizes)
    band = np.searchsorted(scheme.largest_sizes, sizes.min())
    values = (
        np.random.default_rng(n_shared)
        .integers(0, 2**64, sizes.sum(), np.uint64)
        .tolist()
    )
    if worst_case:
        # Put one difference in every partition, then a second in another part of each partition.
        n = int(scheme.n_partitions[band])
        parts = (i % n * PARTS + i // n for i in range(n_different))
        values[:n_different] = [(2 * part + 1) * 2**63 // (n * PARTS) for part in parts]
    shared = values[n_different:][:n_shared]
    features = sorted(shared + values[:n_left]) + sorted(
        shared + values[n_left:n_different]
    )

    signatures, entry_ids = scheme.signatures(
        np.array(features, np.uint64), lengths_to_offsets(sizes), entries
    )
    left, right = np.flatnonzero(entries.bands == band)
    n_common = len(
        np.intersect1d(signatures[entry_ids == left], signatures[entry_ids == right])
    )
    assert n_common > entries.spare[[left, right]].max()


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "tiled and salted"])
def test_clusters_match_brute_force(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(neighbourhoods, "BLOCK_SHINGLES", 2000)
        monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", -1)
    rows = (
        make_similarity_clusters()
        + corpora.EDGE_CASE_ROWS
        + [(None, generate_text("base", 150))]
    )
    actual = jaccard_join.cluster_near_duplicates(corpora.table(spark, rows)).collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(brute_force_classes(rows))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 0.6)], ids=str
)
def test_pairs_and_membership_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(neighbourhoods, "BLOCK_SHINGLES", 10_000)
    rows = make_similarity_clusters()
    shingle_sets, edges = brute_force_links(rows, similarity)
    canonical_ids = [
        min(
            doc_id for (doc_id, _), other in zip(rows, shingle_sets) if other == current
        )
        for current in shingle_sets
    ]
    endpoints = (sorted([canonical_ids[a], canonical_ids[b]]) for a, b in edges)
    expected = {(left, right) for left, right in endpoints if left != right}

    pairs, members = jaccard_join.find_similar_pairs(
        corpora.table(spark, rows), similarity
    )
    assert sorted(pairs.collect()) == sorted(expected)
    assert dict(members.collect()) == {
        doc_id: canonical_id for (doc_id, _), canonical_id in zip(rows, canonical_ids)
    }


def test_signatures_are_shuffled_in_disjoint_slices(spark, monkeypatch):
    slices = []
    count_unshared = jaccard_join.count_unshared

    def spy_count_unshared(df, value_col, owner_col):
        slices.append(set(df.toArrow()[value_col].to_pylist()))
        return count_unshared(df, value_col, owner_col)

    monkeypatch.setattr(jaccard_join, "count_unshared", spy_count_unshared)
    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)] + [
        (30, replace_random_words(generate_text(0, 200), 1, 0))
    ]
    join = jaccard_join._SimilarityJoin(
        corpora.table(spark, rows), SimilarityConfig(), "doc_id", "text"
    )

    assert {row.node.id for row in join._suspects().collect()} == {0, 30}
    assert (
        2 * max(map(len, slices)) < sum(map(len, slices)) == len(set().union(*slices))
    )


def test_large_loose_cluster_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "BLOCK_SHINGLES", 2000)
    actual = jaccard_join.cluster_near_duplicates(
        corpora.table(spark, make_near_duplicates())
    ).collect()
    assert corpora.sort_rows(actual) == corpora.sort_rows(
        brute_force_classes(make_near_duplicates())
    )


def test_large_loose_cluster_probes_only_prefix_and_near_duplicate_pair(
    spark, monkeypatch
):
    anchor, *others = (shingles(text, 5) for _, text in make_near_duplicates())
    rows = [
        (
            0,
            node,
            node,
            len(shingle_set),
            5 * len(shingle_set & anchor) >= 4 * len(shingle_set | anchor),
            [*map(hash, shingle_set)],
        )
        for node, shingle_set in enumerate(others, 1)
    ]
    columns = ["anchor", "node", "set_key", "size", "is_attached", "shingles"]
    members = spark.createDataFrame(rows, columns)
    monkeypatch.setattr(neighbourhoods, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(neighbourhoods, "_compare_tiles", lambda members, *_: members)
    candidates = neighbourhoods.find_neighbourhood_edges(
        members, members, Fraction(4, 5), every_link=False
    )

    assert members.where("not is_attached").count() > 150
    assert {row.node for row in candidates.where("seeks").collect()} == {
        1,
        7,
        len(others),
    }


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1], ids=["broadcast", "salted"])
def test_deduplication_keeps_one_row_per_cluster(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    base = generate_text("base", 200)
    near_duplicates = [
        (doc_id, replace_random_words(base, 1, doc_id), "a") for doc_id in range(5, 300)
    ]
    docs = corpora.table(
        spark, near_duplicates + near_duplicates[:2] * 150 + corpora.EDGE_CASE_ROWS
    )
    deduplicated = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = {near_duplicates[0], *corpora.EDGE_CASE_ROWS}
    assert corpora.sort_rows(
        row[:3] for row in deduplicated.collect()
    ) == corpora.sort_rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert (
        jaccard_join.cluster_near_duplicates(corpora.table(spark, [])).collect() == []
    )


def test_near_duplicate_query_matches_sql(spark, medium_dir):
    clusters = queries.near_duplicate_classes(spark, medium_dir)
    assert_matches_sql(clusters, queries_sql.NEAR_DUPLICATE_CLASSES, medium_dir)


def test_connected_components_of_permuted_chain_and_star_graph(spark):
    chain = list(pairwise(random.Random(1).sample(range(60), 60)))
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = spark.createDataFrame(
        chain + star + star + [(7, 7)], "left long, right long"
    )
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert dict(connected_components(edges).collect()) == expected
