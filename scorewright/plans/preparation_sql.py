"""DuckDB SQL equivalents of the results in :mod:`scorewright.plans.preparation`."""

from scorewright.sources.catalog_sql import (
    CUSTOMERS,
    FEATURE_LIST,
    FEATURE_NAME,
    SPARSE_LINES,
    bucket,
    cells,
    feature_numbers,
)

PREVIEW = "SELECT * FROM satisfaction ORDER BY ALL NULLS FIRST LIMIT 20"

LABEL_CAST = "SELECT id, target, target::DOUBLE AS label FROM satisfaction"

FEATURE_COLUMNS = "SELECT * EXCLUDE (id, target) FROM satisfaction"

CLASS_FILTER = "SELECT * FROM satisfaction WHERE target = 0"

ROW_COUNTS = """
    SELECT count(*) AS n_rows, count(*) FILTER (target = 0) AS n_negative,
           count(*) FILTER (target = 1) AS n_positive
    FROM satisfaction"""

FEATURE_VALIDATION = f"""
    WITH packed AS (SELECT id, {FEATURE_LIST} AS features FROM satisfaction)
    SELECT {FEATURE_NAME} AS feature,
           count(id) - count(x) AS n_null,
           count(*) FILTER (NOT isfinite(x)) AS n_not_finite,
           count(*) FILTER (isfinite(x)) AS n_finite,
           count(*) FILTER (isfinite(x) AND x < 0) AS n_negative,
           min(x) FILTER (isfinite(x)) AS min_value,
           max(x) FILTER (isfinite(x)) AS max_value,
           count(DISTINCT x) FILTER (isfinite(x)) < 2 AS is_constant
    FROM {feature_numbers("satisfaction")} LEFT JOIN {cells("packed")} USING (feature_no)
    GROUP BY feature_no"""

FEATURE_VECTORS = (
    f"WITH {CUSTOMERS} SELECT id, target::DOUBLE AS label, features FROM customers"
)

CLASS_DISTRIBUTION = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, target NULLS LAST))::INTEGER AS place,
           target::DOUBLE AS label, count(*) AS n_rows
    FROM satisfaction GROUP BY target"""

BALANCING_RATIO = """
    SELECT count(*) FILTER (target IN (0, 1)) AS n_rows,
           count(*) FILTER (target = 0) AS n_negative,
           count(*) - n_rows AS n_skipped,
           avg(target) FILTER (target IN (0, 1)) + 0.03 AS ratio
    FROM satisfaction"""

CLASS_WEIGHTS = """
    SELECT id, target, if(target = 0, ratio, 1 - ratio) AS weight
    FROM (SELECT *, avg(target) OVER () + 0.03 AS ratio FROM satisfaction WHERE target IN (0, 1))"""

TRAIN_TEST_SPLIT = f"""
    SELECT id, target, if({bucket("split", "id", 100)} < 70, 'train', 'test') AS subset
    FROM satisfaction"""

KFOLD_ASSIGN = f"""
    SELECT id, target, {bucket("fold", "id", 3)} AS fold
    FROM satisfaction WHERE {bucket("split", "id", 100)} < 70"""

SPARSE_RANDOM_SPLIT = f"""
    WITH {SPARSE_LINES}
    SELECT line_id, label, if({bucket("split", "line_id", 100)} < 60, 'train', 'test') AS subset
    FROM valid_lines"""
