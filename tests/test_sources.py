"""Tests for the line, file and typed table readers. All test data is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from scorewright import UnusableDataError
from scorewright.functions.vectors import get_feature_names
from scorewright.plans import ingest, ingest_sql
from scorewright.sources import catalog
from scorewright.sources.csv_lines import (
    CsvLayout,
    infer_load_schema,
    parse_csv_lines,
    typed_rows,
)
from scorewright.sources.feature_tables import (
    feature_names_between,
    feature_names_except,
    assemble_features,
)
from scorewright.sources.sparse_lines import parse_sparse_lines
from tests import made_up
from tests.comparison import assert_matches_sql


def make_lines_df(spark, lines):
    return spark.createDataFrame(made_up.line_table(lines))


def test_csv_parser_assigns_first_matching_status(spark):
    lines_df = make_lines_df(spark, [line for line, _ in made_up.CSV_STATUS_CASES])
    parsed_df = parse_csv_lines(lines_df, catalog.CUSTOMER_CSV_LAYOUT).sort("line_id")
    assert parsed_df.select("line", "status").collect() == made_up.CSV_STATUS_CASES


def test_sparse_parser_assigns_first_matching_status(spark):
    lines_df = make_lines_df(spark, [line for line, _ in made_up.SPARSE_STATUS_CASES])
    parsed_df = parse_sparse_lines(lines_df, counts_only=True).sort("line_id")
    assert parsed_df.select("line", "status").collect() == made_up.SPARSE_STATUS_CASES


def test_ingest_matches_sql_on_fuzzed_lines(spark, tmp_path):
    rng = random.Random(11)
    fragments = [
        *"00001111279+-..eE \t\r:,#df",
        "e9",
        "inf",
        "2147483647",
        "\x0c",
        "\u0663",
    ]

    def fuzz_value(*valid_values):
        random_token = "".join(rng.choices(fragments, k=rng.randint(1, 4)))
        return random_token if rng.random() < 0.4 else rng.choice(valid_values)

    def make_csv_line():
        fields = {name: fuzz_value("0", "3") for name in ("f001", "f002", "f320")}
        return made_up.csv_line(fuzz_value("5"), fuzz_value("0", "1"), **fields)

    def make_sparse_line():
        pairs = [f"{fuzz_value(index)}:{fuzz_value('1')}" for index in ("2", "30")]
        return " ".join([fuzz_value("0", "1"), *pairs])

    tables = {
        "satisfaction_csv": made_up.line_table([make_csv_line() for _ in range(1500)]),
        "sparse_lines": made_up.line_table([make_sparse_line() for _ in range(5000)]),
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    for query, sql in (
        (ingest.csv_load, ingest_sql.CSV_LOAD),
        (ingest.csv_file_report, ingest_sql.CSV_FILE_REPORT),
        (ingest.csv_schema_inference, ingest_sql.CSV_SCHEMA_INFERENCE),
        (ingest.sparse_load, ingest_sql.SPARSE_LOAD),
        (ingest.sparse_file_report, ingest_sql.SPARSE_FILE_REPORT),
    ):
        assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_very_long_sparse_lines_are_fully_parsed(spark):
    line = "1 " + " ".join(f"{index}:0.25" for index in range(1, 100_001))
    parsed_df = parse_sparse_lines(
        make_lines_df(spark, [line, line + "x", line + " 5:1"])
    ).sort("line_id")
    assert [row.status for row in parsed_df.collect()] == [
        "valid",
        "bad_pair",
        "bad_index",
    ]
    assert parsed_df.first().features.indices == list(range(100_000))


def test_typed_rows_uses_header_names_and_preserves_large_integer_precision(spark):
    lines_df = make_lines_df(
        spark,
        [
            "key, a.b ,A.B,line_id,,answer\r",
            "1,9007199254740993,0.0,0,-3,1.0",
            "2,0,1,0, +4 ,0\r",
            "3,words,1,0.5,1,0",
        ],
    )
    layout = CsvLayout(4, "key", "answer")
    parsed_df = parse_csv_lines(lines_df, layout)
    typed_df = (
        typed_rows(parsed_df, infer_load_schema(parsed_df, layout))
        .sort("line_id")
        .drop("line_id")
    )

    assert typed_df.columns == ["key", "a.b", "A.B_3", "line_id_4", "f004", "answer"]
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "int",
        "int",
        "double",
    ]
    assert typed_df.collect() == [
        (1, 9007199254740993, 0.0, 0, -3, 1.0),
        (2, 0, 1.0, 0, 4, 0.0),
    ]


@pytest.mark.parametrize(
    ("load", "loaded", "statuses"),
    [
        (ingest.csv_load, "customers", made_up.CSV_STATUS_CASES),
        (ingest.sparse_load, "vectors", made_up.SPARSE_STATUS_CASES),
    ],
)
def test_load_quarantines_invalid_lines_and_rerun_overwrites_both_outputs(
    spark, odd_dir, one_class_dir, tmp_path, load, loaded, statuses
):
    load(spark, odd_dir, str(tmp_path))
    quarantine_pdf = (
        pq.read_table(tmp_path / "quarantine").to_pandas().sort_values("line_id")
    )
    invalid_cases = [case for case in statuses if case[1].startswith(("bad", "field"))]
    assert list(zip(quarantine_pdf.line, quarantine_pdf.reason)) == invalid_cases
    assert not quarantine_pdf[["file_name", "line_no"]].duplicated().any()

    load(spark, one_class_dir, str(tmp_path))
    assert [
        pq.read_table(tmp_path / name).num_rows for name in (loaded, "quarantine")
    ] == [29, 0]


def test_features_are_selected_by_name_or_position_and_must_be_numeric(spark):
    df = spark.sql(
        "SELECT 1 AS id, 0.0 AS `a.b`, 1 AS target, 2.5F AS `c``d`, 'x' AS note"
    )
    feature_names = feature_names_except(df, "id", "target", "note")
    assembled_df = assemble_features(df, feature_names)
    assert get_feature_names(assembled_df) == [
        "a.b",
        "c`d",
    ] and assembled_df.first().features == ([1], [2.5])
    assert feature_names_between(df, 1, 3, "target") == ["a.b"]
    with pytest.raises(UnusableDataError, match="numeric: note"):
        feature_names_except(df, "id", "target")
    with pytest.raises(UnusableDataError, match="include the target"):
        feature_names_between(df, 1, 1, "target")
