"""Helpers for comparing a DataFrame with a DuckDB query over the same data directory."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(
    result_df, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types, nulls and values match the SQL result, ignoring row order."""
    actual = _sorted(result_df.toArrow())
    expected = _sorted(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert (
                actual_col.value_lengths().to_pylist()
                == expected_col.value_lengths().to_pylist()
            ), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                np.asarray(actual_col),
                np.asarray(expected_col),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sorted(table: pa.Table) -> pa.Table:
    def to_sort_key(value):
        if isinstance(value, list):
            return 3, np.round(np.array(value, float), 5).tolist()
        if value is None or value != value:
            return (0,) if value is None else (1,)
        return 2, round(value, 5) if isinstance(value, float) else value

    keys = [[to_sort_key(value) for value in row.values()] for row in table.to_pylist()]
    return table.take(
        pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())
    )
