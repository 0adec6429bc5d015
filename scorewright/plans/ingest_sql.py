"""DuckDB SQL equivalents of the results in :mod:`scorewright.plans.ingest`."""

from scorewright.sources.catalog_sql import CSV_LINES, SPARSE_LINES, try_parse_integer

_FILE_REPORT = (
    "SELECT file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no"
)

CSV_LOAD = f"""
    WITH {CSV_LINES}
    SELECT line_id, id, features, target::INTEGER AS target FROM csv_lines WHERE status = 'valid'"""

CSV_SCHEMA_INFERENCE = f"""
    WITH {CSV_LINES},
    complete AS (SELECT * FROM csv_lines WHERE len(fields) = 322),
    tallies AS (
        SELECT column_no,
               count(*) FILTER (field = '') AS n_empty,
               count(*) FILTER (field != '') AS n_filled,
               count(x) AS n_numbers,
               count({try_parse_integer("field", "INTEGER")}) AS n_int,
               count({try_parse_integer("field", "BIGINT")}) AS n_bigint
        FROM range(1, 323) AS positions(column_no)
        LEFT JOIN (
            SELECT unnest(fields) AS field, unnest(numbers) AS x,
                   generate_subscripts(fields, 1) AS column_no
            FROM complete WHERE status != 'header') USING (column_no)
        GROUP BY column_no)
    SELECT column_no::INTEGER AS column_no,
           (SELECT arg_min(fields, line_id) FROM complete WHERE status = 'header')[column_no]
               AS column_name,
           CASE n_filled WHEN 0 THEN 'string' WHEN n_int THEN 'int' WHEN n_bigint THEN 'bigint'
                WHEN n_numbers THEN 'double' ELSE 'string' END AS inferred_type,
           n_empty, n_filled - n_numbers AS n_text
    FROM tallies"""

CSV_FILE_REPORT = f"WITH {CSV_LINES} {_FILE_REPORT} FROM csv_lines GROUP BY ALL"

SPARSE_LOAD = f"""
    WITH {SPARSE_LINES}
    SELECT line_id, label, coalesce(max(list_max(numbered)) OVER (), 0) AS width,
           list_transform(numbered, lambda n: n - 1) AS indices, entries
    FROM valid_lines"""

SPARSE_FILE_REPORT = f"WITH {SPARSE_LINES} {_FILE_REPORT} FROM usage_lines GROUP BY ALL"
