"""Tests for lossless WARC round trips. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from scorewright.llm import queries, queries_sql, warc
from scorewright.operators import lookup
from tests import made_up
from tests.comparison import assert_matches_sql
from tests.llm import corpora

DUPLICATE_HTML = "<p>é</p>" * 11 + "!"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", DUPLICATE_HTML)
        for page_id in range(40, 10, -1)
    ),
    *((page_id, "http://example.org/short", DUPLICATE_HTML[:-1]) for page_id in (1, 2)),
    (3, None, None),
    (4, "http://example.org/a b\r\nWARC-Type: forged/ü", ""),
    (5, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r\n\r\n"),
    (6, "http://example.org/long", corpora.generate_text("long", 400_000)),
    *[(7, "http://example.org/twice", corpora.generate_text("twice", 50))] * 2,
    (None, "http://example.org/no-id", DUPLICATE_HTML),
]


def page_table(pages):
    return made_up.table(pages, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_external_warc_record(record_type, block):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Note: one\r\n two\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.mark.parametrize(
    ("pages", "max_broadcast_rows"),
    [(PAGES, 1000), (PAGES, -1), ([], 1000)],
    ids=range(3),
)
def test_duplicate_payloads_become_revisit_records(
    spark, tmp_path, monkeypatch, pages, max_broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    data_dir = made_up.write_tables(tmp_path, {"pages": page_table(pages)})
    records = queries.archived_pages(spark, data_dir)
    assert_matches_sql(records, queries_sql.ARCHIVED_PAGES, data_dir)


def test_archived_pages_query_matches_sql(spark, medium_dir):
    records = queries.archived_pages(spark, medium_dir)
    assert_matches_sql(records, queries_sql.ARCHIVED_PAGES, medium_dir)


def test_payloads_round_trip_across_multiple_archives_after_rerun(spark, tmp_path):
    pages = spark.createDataFrame(page_table(PAGES))
    with_conflicting_cols = pages.repartition(12).selectExpr(
        "*", "1 as id", "2 as archive"
    )
    archives = warc.write_archives(
        with_conflicting_cols, str(tmp_path / "raw 100%"), archive_bytes=2000
    )
    for _ in range(2):
        report = warc.normalize_archives(archives, str(tmp_path / "seekable"))
    records = warc.fetch_records(
        warc.read_index(spark, str(tmp_path / "seekable"))
    ).collect()

    assert report.count() > 8
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    expected = [
        (page_id, data, hashlib.sha256(data).hexdigest()) for page_id, data in payloads
    ]
    actual = [(row.page_id, bytes(row.payload), row.payload_digest) for row in records]
    assert corpora.sort_rows(actual) == corpora.sort_rows(expected)
    assert {row.record_type for row in records} == {"response"}
    assert len({row.record_id for row in records}) == len(PAGES)


def test_large_payloads_flush_batch_early():
    rows = [
        (page_id, bytes(5_000_000 if page_id < 5 else 10)) for page_id in range(200)
    ]
    batches = list(warc._batch_rows(rows))
    assert list(map(len, batches)) == [2, 2, 128, 68]
    assert [row for batch in batches for row in batch] == rows


def test_normalizes_external_and_corrupt_archives_to_one_indexed_gzip_member_per_record(
    spark, tmp_path
):
    records = [
        make_external_warc_record("warcinfo", b""),
        make_external_warc_record("resource", bytes(range(256)) * 9),
    ]
    warc_bytes = b"".join(records)
    files = {
        "stream.warc.gz": (gzip.compress(warc_bytes), 2, False),
        "members.warc.gz": (b"".join(map(gzip.compress, records)), 2, False),
        "plain text.warc": (warc_bytes, 2, False),
        "nothing.warc.gz": (gzip.compress(b""), 0, False),
        "short.warc.gz": (gzip.compress(warc_bytes[:-50]), 1, True),
        "garbage.warc.gz": (gzip.compress(warc_bytes + b"<html>"), 2, True),
        "cut.warc.gz": (gzip.compress(warc_bytes)[:-60], 1, True),
    }
    for name, (data, _, _) in files.items():
        (tmp_path / name).write_bytes(data)
    archives = warc.list_archives(spark, f"{tmp_path}/*.warc*")
    report = warc.normalize_archives(archives, str(tmp_path / "out")).collect()

    assert len(report) == len(files)
    for row in report:
        _, n_records, is_corrupt = files[Path(row.archive).name]
        assert (row.n_records, row.error is not None) == (n_records, is_corrupt)
        path = tmp_path / "out" / Path(row.normalized).name
        data, index = path.read_bytes(), Path(f"{path}{warc.INDEX_SUFFIX}").read_text()
        assert list(iter_gzip_members(data)) == records[:n_records]
        entries = map(json.loads, index.splitlines())
        spans = [(entry["offset"], entry["length"]) for entry in entries]
        assert [
            gzip.decompress(data[offset:][:length]) for offset, length in spans
        ] == records[:n_records]
