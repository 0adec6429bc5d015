"""Parse unquoted CSV files with a header, an integer key, numeric features and a 0/1 target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from scorewright.frames import prevent_inlining
from scorewright.functions.csv_fields import (
    BIGINT,
    EMPTY,
    INT,
    SQL_TYPES,
    TEXT,
    parse_csv_fields,
)
from scorewright.functions.text import WHITE_SPACE
from scorewright.functions.vectors import to_dense_array, quoted
from scorewright.sources import VALID

# Lines with these statuses contain no data, so they are neither loaded nor quarantined.
SKIPPED_STATUSES = ("blank", "header")


@dataclass(frozen=True)
class CsvLayout:
    """Expected layout of a CSV line. If ``feature_names`` is empty, names come from the header."""

    n_features: int
    key_name: str = "ID"
    target_name: str = "TARGET"
    feature_names: tuple[str, ...] = ()

    @property
    def n_fields(self) -> int:
        """Number of fields per line: the key, the features and the target."""
        return self.n_features + 2

    @property
    def declared_columns(self) -> dict[str, str]:
        """Fallback names and types that fit any valid line, used when inference is not possible."""
        feature_types = {
            f"f{feature_no:03d}": "double"
            for feature_no in range(1, self.n_features + 1)
        }
        return {self.key_name: "bigint", **feature_types, self.target_name: "int"}


class CsvColumn(NamedTuple):
    """A CSV column's name, inferred type, and counts of empty and non-numeric values."""

    column_no: int
    name: str | None
    inferred_type: str
    n_empty: int
    n_text: int


def parse_csv_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse raw CSV lines, adding ``id``, ``label``, ``features``, ``kinds`` and ``status``.

    The status is the first match among ``blank``, ``header``, ``field_count``, ``bad_id``,
    ``bad_feature``, ``bad_target`` and ``valid``. ``kinds`` holds type codes for the key, each stored
    feature and the target, so the schema can be inferred without reparsing. If an integer could
    lose precision as a double, the line's raw fields are also kept in ``exact_fields``.
    """
    has_key = f"fields.kinds[0] in ({INT}, {BIGINT})"
    status = expr(f"""case
            when fields.n_fields = 1 and fields.first = '' then 'blank'
            when is_header then 'header'
            when fields.n_fields != {layout.n_fields} then 'field_count'
            when not {has_key} then 'bad_id'
            when not fields.inner_are_numbers then 'bad_feature'
            when fields.last != 0 and fields.last != 1 then 'bad_target'
            else '{VALID}'
        end as status""")
    features = struct("fields.indices", "fields.values")
    may_lose_precision = (
        f"greatest(array_max(fields.values), -array_min(fields.values)) >= {2**53}d"
    )
    parsed_df = (
        lines_df.withColumn("fields", parse_csv_fields("line"))
        .withColumn("is_header", col("fields.first") == layout.key_name)
        .select(
            *lines_df.columns,
            expr(f"if({has_key}, bigint(fields.first), null) as id"),
            expr("case fields.last when 0 then 0d when 1 then 1d end as label"),
            features.alias("features", metadata={"width": layout.n_features}),
            expr(
                f"if(fields.n_fields = {layout.n_fields}, fields.kinds, null) as kinds"
            ),
            expr(f"if({may_lose_precision}, split(line, ','), null) as exact_fields"),
            status,
        )
    )
    return parsed_df.withColumn("status", prevent_inlining(col("status")))


def infer_columns(parsed_df: DataFrame, layout: CsvLayout) -> list[CsvColumn]:
    """Infer column names and types from all parsed lines with the expected field count.

    Names come from the first header. Columns with no values default to ``string``.
    """
    indices_expr = f"concat(array(-1), features.indices, array({layout.n_features}))"
    fields_df = parsed_df.selectExpr(
        "line_id",
        "status = 'header' as is_header",
        f"inline(arrays_zip({indices_expr}, kinds)) as (index, kind)",
    )
    stats_df = fields_df.groupBy(expr("index + 2 as column_no")).agg(
        expr("count_if(not is_header) as n_stored"),
        expr(f"max(if(is_header, {EMPTY}, kind)) as widest"),
        expr(f"count_if(not is_header and kind = {EMPTY}) as n_empty"),
        expr(f"count_if(not is_header and kind = {TEXT}) as n_text"),
        expr("min(if(is_header, line_id, null)) as first_header"),
    )
    stats_by_column = {column_no: stats for column_no, *stats in stats_df.collect()}

    default_stats = (0, EMPTY, 0, 0, None)
    n_lines, *_, header_line_id = stats_by_column.get(1, default_stats)
    columns = []
    for column_no, name in enumerate(
        _header_names(parsed_df, header_line_id, layout), start=1
    ):
        n_stored, widest_type, n_empty, n_text, _ = stats_by_column.get(
            column_no, default_stats
        )
        has_implicit_zeros = n_stored < n_lines
        inferred_type = SQL_TYPES[
            max(widest_type, INT) if has_implicit_zeros else widest_type
        ]
        columns.append(CsvColumn(column_no, name, inferred_type, n_empty, n_text))
    return columns


def infer_load_schema(parsed_df: DataFrame, layout: CsvLayout) -> dict[str, str]:
    """Infer names from the header and the narrowest numeric types that fit every valid line."""
    inferred_columns = infer_columns(
        parsed_df.where(col("status").isin(VALID, "header")), layout
    )
    if layout.feature_names:
        layout_names = (layout.key_name, *layout.feature_names, layout.target_name)
        inferred_columns = [
            column._replace(name=name)
            for column, name in zip(inferred_columns, layout_names)
        ]
    names, types = [], []
    for column, (declared_name, declared_type) in zip(
        inferred_columns, layout.declared_columns.items()
    ):
        names.append(column.name or declared_name)
        types.append(
            declared_type if column.inferred_type == "string" else column.inferred_type
        )
    return dict(zip(_deduplicate_names(names), types))


def typed_rows(
    parsed_df: DataFrame, schema: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    """Select ``line_id``, one typed column per field, and any ``extra_exprs`` from valid lines."""
    (key, key_type), *features, (target, target_type) = schema.items()

    def build_feature_expr(index: int, name: str, sql_type: str) -> str:
        value_expr = f"cast(dense[{index}] as {sql_type})"
        if sql_type == "bigint":
            value_expr = f"coalesce(bigint(exact_fields[{index + 1}]), {value_expr})"
        return f"{value_expr} as {quoted(name)}"

    cast_exprs = [
        f"cast(id as {key_type}) as {quoted(key)}",
        *(build_feature_expr(index, *column) for index, column in enumerate(features)),
        f"cast(label as {target_type}) as {quoted(target)}",
    ]
    valid_df = parsed_df.where(col("status") == VALID).withColumn(
        "dense", to_dense_array(len(features))
    )
    return valid_df.selectExpr("line_id", *cast_exprs, *extra_exprs)


def _header_names(
    parsed_df: DataFrame, line_id: int | None, layout: CsvLayout
) -> list[str | None]:
    if line_id is None:
        return [None] * layout.n_fields
    header = parsed_df.where(col("line_id") == line_id).select("line").first()
    return [name.strip(WHITE_SPACE) for name in header.line.split(",")]


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate names with their column number, ignoring case as Spark does."""
    seen, unique_names = {"line_id"}, []
    for column_no, name in enumerate(names, start=1):
        while name.lower() in seen:
            name = f"{name}_{column_no}"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
