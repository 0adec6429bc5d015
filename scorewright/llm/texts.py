"""Helpers for running NumPy and Arrow code over a text column in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from scorewright.llm.ragged import slice_by_size

# Intermediate arrays are many times larger than the input text, so this bounds per-task memory.
CHUNK_BYTES = 2**21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few chunks, unless it is already configured.

    Spark's 64 MB default suits short rows, but uses hundreds of megabytes per task on text data.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _chunk_slices(texts)])

    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for each filter or field.
    return text_udf.asNondeterministic()(sanitize_text(text))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into chunks bounded by the size of the ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in _chunk_slices(batch["text"]))


def to_struct_array(**fields: ArrayLike) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
