"""Write web archives, make them seekable, and read them back in parallel.

An archive compressed as a single gzip stream can only be read sequentially. The normalizer
decompresses it once and writes each record as a separate gzip member, with a sidecar index of
offsets. This gives tasks random access to records, so large archives are splittable like any table.

Each task streams whole archives one record at a time, and payloads are never shuffled. Tasks
access files through Arrow file systems (local, HDFS, S3, GCS). A file is renamed to its final path
only when complete, so a retried task overwrites only its own output.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from pathlib import PurePosixPath
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewright import filesystem
from scorewright.llm import warc_format
from scorewright.llm.tables import materialize
from scorewright.llm.texts import sanitize_text
from scorewright.llm.warc_format import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    CorruptArchiveError,
    Record,
)
from scorewright.operators.lookup import lookup_join

ARCHIVE_BYTES = 2**26
MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".index.jsonl"

# Single-stream archives are an intermediate format, so speed matters more than size.
STREAM_COMPRESSION, MEMBER_COMPRESSION = 1, 6

_RECORDS_PER_BATCH = 128
_PAYLOAD_BYTES_PER_BATCH = 2**23
_MANIFEST_SCHEMA = (
    "archive string, number long, record_id string, page_id long,"
    " payload_bytes long, payload_digest string"
)
_REPORT_SCHEMA = "archive string, normalized string, n_records long, error string"
_INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, url string, page_id string, refers_to string,"
    " payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one response record per page to single-stream gzip archives and return a manifest.

    Output rolls over to a new archive after ``archive_bytes`` of records. Null HTML becomes an
    empty payload, a null URL becomes ``about:blank``, and rows are not deduplicated. The manifest
    lists each record's ``archive``, its ``number`` within it, its ids, and its payload length and
    digest. Existing archives in the folder are left untouched.
    """
    folder = filesystem.make_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4().hex[:12]

    def write_archive(path: str, rows: Iterator[dict]) -> Iterator[tuple]:
        n_bytes = 0
        with _atomic_write(path) as file, gzip.open(
            file, "wb", STREAM_COMPRESSION
        ) as stream:
            for record_no, page in enumerate(rows):
                record_id = (
                    f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record_no}').urn}>"
                )
                fields = {
                    "WARC-Record-ID": record_id,
                    "WARC-Date": date,
                    "WARC-Target-URI": quote(
                        page["url"] or "about:blank", safe=punctuation
                    ),
                    PAGE_ID: page["id"],
                }
                record = warc_format.build_html_response(fields, page["html"])
                n_bytes += stream.write(bytes(record))
                yield path, record_no, record_id, page["id"], *record.full_payload()
                if n_bytes >= archive_bytes:
                    return

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for archive_no, first_row in zip(count(), rows):
            filename = (
                f"pages-{run_id}-{first_row['partition']:05}-{archive_no:03}.warc.gz"
            )
            yield from write_archive(
                filesystem.join(folder, filename), chain([first_row], rows)
            )

    input_df = pages.select(
        spark_partition_id().alias("partition"),
        col(id_col).cast("long").alias("id"),
        sanitize_text(url_col).alias("url"),
        sanitize_text(html_col).cast("binary").alias("html"),
    )
    return materialize(
        _map_rows(input_df, write_partition, _MANIFEST_SCHEMA), "written-records"
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a path or glob pattern in an ``archive`` column."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(col("path").alias("archive"))
    )


def find_revisits(manifest: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Find the records in a :func:`write_archives` manifest that duplicate another's payload.

    Among identical payloads of at least ``min_bytes``, the record with the smallest page id is the
    ``original``. Null ids sort last, and ties are broken by archive path and record number.
    """
    candidates = manifest.where(col("payload_bytes") >= min_bytes)
    is_id_null = col("page_id").isNull().alias("lacks_id")
    sort_key = struct(is_id_null, "page_id", "archive", "number", "record_id")
    by_digest = candidates.groupBy("payload_digest").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    original = struct("first.record_id", "first.page_id").alias("original")
    originals = materialize(
        by_digest.where("n > 1").select("payload_digest", original), "repeated-payloads"
    )
    duplicates = lookup_join(
        candidates, originals, ["payload_digest"], F.hash("record_id")
    )
    return duplicates.where("record_id != original.record_id").select(
        "archive", "number", "original"
    )


def normalize_archives(
    archives: DataFrame, folder: str, revisits: DataFrame | None = None
) -> DataFrame:
    """Rewrite each ``archive`` into ``folder`` with one gzip member per record, and index it.

    Inputs may be single-stream gzip, multi-member gzip or uncompressed. Records are copied byte for
    byte, except that those from :func:`find_revisits` become revisit records. The result has one
    row per archive: its ``normalized`` path, ``n_records``, and the ``error`` if it is corrupt.
    Records read before an error are kept. Null and duplicate paths are skipped.
    """
    folder = filesystem.make_dir(archives.sparkSession, folder)

    def normalize_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for source, group in groupby(rows, itemgetter("archive")):
            originals = {
                row["number"]: row["original"] for row in group if row.get("original")
            }
            stem = PurePosixPath(source).name.partition(".")[0].lstrip("_")
            filename = (
                f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}.warc.gz"
            )
            target = filesystem.join(folder, filename)
            yield source, target, *_normalize_file(source, target, originals)

    input_df = materialize(archives.select("archive").dropna().distinct(), "archives")
    n_archives = max(input_df.count(), 1)
    if revisits is not None:
        input_df = input_df.unionByName(revisits, allowMissingColumns=True)
    by_archive = input_df.repartition(n_archives, "archive").sortWithinPartitions(
        "archive"
    )
    return materialize(
        _map_rows(by_archive, normalize_partition, _REPORT_SCHEMA),
        "normalized-archives",
        compact=False,
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalized archives, adding the ``archive`` path."""
    folder = filesystem.qualify_path(spark, folder)
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return entries.withColumn("archive", concat(lit(f"{folder}/"), "file")).drop("file")


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each index entry by offset, decompressing it independently.

    ``payload_bytes`` and ``payload_digest`` are computed from the data read. A revisit has an empty
    ``payload``, the original's length and digest, and the original's page id as ``refers_to``.
    """
    field_names = (
        "WARC-Record-ID",
        "WARC-Type",
        "WARC-Target-URI",
        PAGE_ID,
        REFERS_TO_PAGE_ID,
    )

    def fetch_partition(entries: Iterator[dict]) -> Iterator[tuple]:
        for path, group in groupby(entries, itemgetter("archive")):
            arrow_fs, fs_path = _resolve_filesystem(path)
            with arrow_fs.open_input_file(fs_path) as file:
                for entry in group:
                    member = gzip.decompress(
                        file.read_at(entry["length"], entry["offset"])
                    )
                    (record,) = warc_format.read_records(io.BytesIO(member))
                    yield *map(
                        record.field, field_names
                    ), *record.full_payload(), record.payload

    records = _map_rows(
        index.select("archive", "offset", "length"), fetch_partition, _RECORDS_SCHEMA
    )
    return records.withColumns(
        {name: col(name).try_cast("long") for name in ("page_id", "refers_to")}
    )


def _normalize_file(
    source: str, target: str, originals: dict[int, dict]
) -> tuple[int, str | None]:
    filename = PurePosixPath(target).name
    n_records = 0
    offset = 0
    with _atomic_write(target + INDEX_SUFFIX) as index, _atomic_write(
        target
    ) as archive:
        try:
            for record in _read_file_records(source):
                if original := originals.get(n_records):
                    record = record.as_revisit(
                        original["record_id"], original["page_id"]
                    )
                member = gzip.compress(bytes(record), MEMBER_COMPRESSION, mtime=0)
                entry = {
                    "file": filename,
                    "offset": offset,
                    "length": len(member),
                    "record_id": record.field("WARC-Record-ID"),
                    "record_type": record.field("WARC-Type"),
                    "url": record.field("WARC-Target-URI"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return n_records, str(error)
    return n_records, None


def _read_file_records(path: str) -> Iterator[Record]:
    arrow_fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        arrow_fs.open_input_stream(fs_path, compression=None)
    ) as file:
        is_compressed = file.peek(2).startswith(b"\x1f\x8b")
        yield from warc_format.read_records(gzip.open(file) if is_compressed else file)


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    temp_path = str(PurePosixPath(fs_path).with_name(f".{uuid.uuid4().hex}.unfinished"))
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    arrow_fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _map_rows(df: DataFrame, transform, schema: str) -> DataFrame:
    """Map each partition in small batches; ``transform`` takes row dicts and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(transform(iter_rows(batches))):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into batches, flushing early on large payloads to limit memory use."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(batch) == _RECORDS_PER_BATCH or n_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
