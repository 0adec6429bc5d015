"""Tests for jump consistent hashing against a reference implementation, and for its guarantees."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorewright.llm import queries
from scorewright.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.llm import corpora

KEYS = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("n_shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    expected = [reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()]
    assert jump_hash(KEYS[:500], n_shards).tolist() == expected


@pytest.mark.parametrize("n_shards", [1, 8, 50])
def test_resharding_stays_balanced_and_moves_keys_only_to_new_shard(n_shards):
    before = jump_hash(KEYS, n_shards)
    after = jump_hash(KEYS, n_shards + 1)
    assert set(after[before != after]) == {n_shards}
    assert np.bincount(after) == pytest.approx(len(KEYS) / (n_shards + 1), rel=0.2)


def test_assignment_is_independent_of_partitioning_and_colocates_hot_key(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'hot', string(id)) as host")
    baseline, repartitioned = (
        sorted(assign_shards(input_df, 5, "host").collect())
        for input_df in (df, df.repartition(7))
    )
    assert baseline == repartitioned
    assert len({row.shard for row in baseline if row.host == "hot"}) == 1
    assert_contiguous_slots(baseline)
    assert {row.to_shard for row in find_moved_rows(df, 5, 7, "id").collect()} == {5, 6}


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), 3, "id"), str(tmp_path / "shards"))
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard_id}")
        for shard_id in range(3)
    ]
    assert sum(map(len, shards)) == 500
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)


def test_sharding_handles_edge_cases(spark):
    docs = corpora.table(spark, corpora.EDGE_CASE_ROWS).selectExpr(
        "*", "'old' as slot", "7 as _shard"
    )
    sharded = assign_shards(docs, 3)
    assert set(sharded.columns) == {*docs.columns, "shard"}
    rows = sharded.collect()
    assert corpora.sort_rows(row[:3] for row in rows) == corpora.sort_rows(
        corpora.EDGE_CASE_ROWS
    )
    assert_contiguous_slots(rows)
    assert assign_shards(docs.limit(0), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        shard_for_key("doc_id", 0)


def test_shard_query_assigns_every_document(spark, medium_dir, documents):
    rows = queries.document_shards(spark, medium_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in documents.items()}
    assert {row[:4] for row in rows} == {
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in encoded.items()
    }
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
