"""DuckDB SQL equivalents of the exact results in :mod:`scorewright.plans.features`."""

from scorewright.sources.catalog_sql import (
    CUSTOMERS,
    STDDEV,
    FEATURE_NAME,
    SPARSE_LINES,
    bucket,
    cells,
    feature_numbers,
    standardized_cells,
)


def scaler(relation: str, source_table: str) -> str:
    """Build SQL for each feature's count, mean and standard deviation over assembled rows."""
    return f"""
        SELECT {FEATURE_NAME} AS feature, count(x) AS n_rows, avg(x) AS mean, {STDDEV} AS std
        FROM {feature_numbers(source_table)} LEFT JOIN {cells(relation)} USING (feature_no)
        GROUP BY feature_no"""


SCALER_FIT = f"WITH {CUSTOMERS} {scaler('customers', 'satisfaction')}"

STANDARDIZE = f"""
    WITH {CUSTOMERS},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM customers)
    SELECT id, target, list(z ORDER BY feature_no) AS scaled
    FROM {standardized_cells("numbered")}
    GROUP BY row_no, id, target"""

FOLD_SCALERS = f"""
    WITH {CUSTOMERS},
    training AS (
        SELECT *, {bucket("fold", "id", 3)} AS fold
        FROM customers WHERE {bucket("split", "id", 100)} < 70)
    """ + " UNION ALL ".join(
    f"""SELECT {held_out} AS held_out, *
        FROM ({scaler(f"(FROM training WHERE fold != {held_out})", "satisfaction")})"""
    for held_out in (0, 1, 2, -1)
)

SPARSE_SCALE = f"""
    WITH {SPARSE_LINES},
    pairs AS (
        SELECT line_id, unnest(numbered) AS n, unnest(entries) AS x,
               (SELECT count(*) FROM valid_lines) AS n_lines
        FROM valid_lines),
    deviations AS (
        SELECT n, if(
            count(*) = n_lines AND min(x) = max(x), 0,
            sqrt((sum((x - mean) ** 2) + (n_lines - count(*)) * mean ** 2) / (n_lines - 1))) AS std
        FROM (SELECT *, sum(x) OVER (PARTITION BY n) / n_lines AS mean FROM pairs)
        GROUP BY n, n_lines, mean),
    scaled_lines AS (
        SELECT line_id, list(if(std = 0, 0, x / std) ORDER BY n) AS scaled
        FROM pairs JOIN deviations USING (n) GROUP BY line_id)
    SELECT line_id, label, list_transform(numbered, lambda n: n - 1) AS indices,
           coalesce(scaled, []) AS scaled
    FROM valid_lines LEFT JOIN scaled_lines USING (line_id)"""
