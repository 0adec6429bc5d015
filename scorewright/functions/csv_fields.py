"""Batched field parsing and type inference for wide numeric CSV lines.

This is the only text step that runs outside the JVM. Spark interprets a lambda once per array
element, which is several times slower than Arrow's vectorized kernels at hundreds of fields per line.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from scorewright.functions.text import (
    INT_MAX,
    INT_MIN,
    INTEGER,
    NUMBER_PATTERN,
    WHITE_SPACE,
)

# Field type codes, narrowest first. A column takes the widest type among its fields.
EMPTY, INT, BIGINT, DOUBLE, TEXT = range(5)
SQL_TYPES = {
    EMPTY: "string",
    INT: "int",
    BIGINT: "bigint",
    DOUBLE: "double",
    TEXT: "string",
}

# Split lines in small batches so that their fields fit in the CPU cache.
LINES_PER_BATCH = 1024

_FIELDS_SCHEMA = (
    "n_fields int, first string, last double, inner_are_numbers boolean, "
    "indices array<int>, values array<double>, kinds array<tinyint>"
)


def parse_csv_fields(line: Column | str) -> Column:
    """Parse a CSV line into a struct that describes its trimmed fields.

    ``first`` is the first field as text and ``last`` is the last as a number, or NaN if non-numeric.
    ``indices`` (zero-based) and ``values`` hold the inner fields other than a literal ``0``.
    ``kinds`` holds the type codes of the first field, the stored inner fields and the last field.
    """

    @arrow_udf(_FIELDS_SCHEMA)
    def split_lines(lines: pa.Array) -> pa.Array:
        starts = range(0, max(len(lines), 1), LINES_PER_BATCH)
        return pa.concat_arrays(
            [_parse_lines(lines.slice(start, LINES_PER_BATCH)) for start in starts]
        )

    return split_lines(line)


def _parse_lines(lines: pa.Array) -> pa.StructArray:
    field_lists = pc.split_pattern(lines, ",")
    fields = field_lists.flatten()
    line_offsets = field_lists.offsets.to_numpy()
    is_stored = pc.not_equal(fields, "0").to_numpy(zero_copy_only=False)
    is_stored[line_offsets[:-1]] = is_stored[line_offsets[1:] - 1] = True
    stored_idx = np.flatnonzero(is_stored)
    texts = pc.ascii_trim(fields.take(stored_idx), WHITE_SPACE)
    numbers, type_codes = _parse_numbers(texts)

    offsets = np.searchsorted(stored_idx, line_offsets).astype(np.int32)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    indices = (stored_idx - np.repeat(line_offsets[:-1], np.diff(offsets)) - 1).astype(
        np.int32
    )
    is_inner = np.ones(len(stored_idx), bool)
    is_inner[first_idx] = is_inner[last_idx] = False
    inner_offsets = np.searchsorted(np.flatnonzero(is_inner), offsets).astype(np.int32)
    columns = {
        "n_fields": np.diff(line_offsets),
        "first": texts.take(first_idx),
        "last": numbers[last_idx],
        "inner_are_numbers": ~np.logical_or.reduceat(
            is_inner & np.isnan(numbers), first_idx
        ),
        "indices": pa.ListArray.from_arrays(inner_offsets, indices[is_inner]),
        "values": pa.ListArray.from_arrays(inner_offsets, numbers[is_inner]),
        "kinds": pa.ListArray.from_arrays(offsets, type_codes),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _parse_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's numeric value (NaN unless a finite number) and inferred type code."""
    decimals = pc.if_else(
        pc.match_substring_regex(texts, f"^{NUMBER_PATTERN}$"), texts, None
    )
    numbers = decimals.cast(pa.float64()).to_numpy(zero_copy_only=False)
    numbers = np.where(np.isfinite(numbers), numbers, np.nan)

    is_integer = pc.match_substring_regex(texts, f"^{INTEGER}$").to_numpy(
        zero_copy_only=False
    )
    fits_64_bits = np.abs(numbers) < 2.0**63
    # Integers on either side of the 64-bit limit round to the same double, so check them exactly.
    for i in np.flatnonzero(is_integer & (np.abs(numbers) == 2.0**63)):
        fits_64_bits[i] = -(2**63) <= Decimal(texts[i].as_py()) < 2**63
    type_masks = {
        INT: is_integer & (numbers >= INT_MIN) & (numbers <= INT_MAX),
        BIGINT: is_integer & fits_64_bits,
        DOUBLE: ~np.isnan(numbers),
        EMPTY: pc.binary_length(texts).to_numpy() == 0,
    }
    return numbers, np.select(list(type_masks.values()), list(type_masks), TEXT).astype(
        np.int8
    )
