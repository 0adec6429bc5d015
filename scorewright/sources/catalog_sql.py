"""Reference implementations of the catalog readers as DuckDB common table expressions.

They expect each table as a view with the same name, and share no code with the Spark readers.
"""

_WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

FEATURE_LIST = r"list_value(*COLUMNS('^f\d+$'))::DOUBLE[]"
FEATURE_NAME = "printf('f%03d', feature_no)"
STDDEV = "if(min(x) = max(x), 0, stddev_samp(x))"
ALL_FINITE = "len(list_filter(features, lambda x: isfinite(x))) = len(features)"


def number(expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null if it is invalid."""
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def try_parse_integer(expr: str, sql_type: str) -> str:
    """Build SQL that parses a string as an integer, returning null on invalid input or overflow."""
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), TRY_CAST({expr} AS {sql_type}), NULL)"


def bucket(salt: str, key: str, n_buckets: int) -> str:
    """Build SQL that computes the salted hash bucket of a key."""
    return f"(('0x' || md5('{salt}:' || {key})[1:8])::BIGINT % {n_buckets})::INTEGER"


def cells(table: str) -> str:
    """Build a subquery that explodes ``features`` into one row per element."""
    return f"""(
        SELECT * EXCLUDE (features), unnest(features) AS x,
               generate_subscripts(features, 1) AS feature_no
        FROM {table})"""


def feature_numbers(table: str) -> str:
    """Build a subquery that lists the 1-based indices of a table's feature columns."""
    return rf"""(
        SELECT column_name[2:]::BIGINT AS feature_no
        FROM (DESCRIBE {table}) WHERE regexp_full_match(column_name, 'f\d+'))"""


def standardized_cells(table: str) -> str:
    """Build a subquery that extends :func:`cells` with ``z``, the per-feature z-score."""
    return f"""(
        SELECT cell.*, if(std = 0, 0, (x - centre) / std) AS z
        FROM {cells(table)} AS cell
        JOIN (SELECT feature_no, avg(x) AS centre, {STDDEV} AS std
              FROM {cells(table)} GROUP BY feature_no)
        USING (feature_no))"""


def areas(table: str, score_col: str, group_by: str) -> str:
    """Build a subquery for class counts and ROC AUC per group, using the rank sum of positives."""
    return f"""(
        SELECT {group_by},
               count(*) FILTER (label = 1) AS n_positive,
               count(*) FILTER (label = 0) AS n_negative,
               (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT {group_by}, label,
                   rank() OVER (PARTITION BY {group_by} ORDER BY {score_col})
                       + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {group_by})"""


CSV_LINES = f"""
    csv_lines AS (
        SELECT *, numbers[2:321] AS features, numbers[322] AS target,
               CASE WHEN fields = [''] THEN 'blank'
                    WHEN fields[1] = 'ID' THEN 'header'
                    WHEN len(fields) != 322 THEN 'field_count'
                    WHEN id IS NULL THEN 'bad_id'
                    WHEN list_count(numbers[2:321]) < 320 THEN 'bad_feature'
                    WHEN numbers[322] IN (0, 1) THEN 'valid'
                    ELSE 'bad_target' END AS status
        FROM (
            SELECT *, {try_parse_integer("fields[1]", "BIGINT")} AS id,
                   list_transform(fields, lambda field: {number("field")}) AS numbers
            FROM (
                SELECT *, list_transform(
                    string_split(line, ','), lambda field: trim(field, {_WHITESPACE})) AS fields
                FROM satisfaction_csv)))"""

SPARSE_LINES = rf"""
    usage_lines AS (
        SELECT *,
               CASE WHEN len(tokens) = 0 THEN 'blank'
                    WHEN tokens[1] LIKE '#%' THEN 'comment'
                    WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
                    WHEN least(list_count(numbered), list_count(entries)) < len(tokens) - 1
                        THEN 'bad_pair'
                    WHEN len(list_filter(
                        numbered, lambda n, i: n <= coalesce(numbered[i - 1], 0))) > 0
                        THEN 'bad_index'
                    WHEN list_min(entries) < 0 THEN 'valid_signed'
                    ELSE 'valid' END AS status
        FROM (
            SELECT *, {number("tokens[1]")} AS label,
                   list_transform(tokens[2:], lambda pair:
                       {try_parse_integer("split_part(pair, ':', 1)", "INTEGER")}) AS numbered,
                   list_transform(tokens[2:], lambda pair:
                       {number("regexp_extract(pair, ':(.*)', 1)")}) AS entries
            FROM (SELECT *, regexp_extract_all(line, '[^ \t\r\n]+') AS tokens FROM sparse_lines))),
    valid_lines AS (SELECT * FROM usage_lines WHERE status LIKE 'valid%'),
    count_lines AS (SELECT * FROM usage_lines WHERE status = 'valid'),
    count_pairs AS (
        SELECT line_id, label, unnest(numbered) AS feature_index, unnest(entries) AS x
        FROM count_lines)"""

CUSTOMERS = f"""
    customers AS (
        SELECT * FROM (SELECT id, target, {FEATURE_LIST} AS features FROM satisfaction)
        WHERE target IN (0, 1) AND {ALL_FINITE})"""

SNAPSHOTS = f"""
    snapshots AS (
        SELECT *, {ALL_FINITE} AS is_complete
        FROM (
            SELECT DISTINCT ON (snapshot_id) snapshot_id, id, taken_at, {FEATURE_LIST} AS features
            FROM customer_feed)),
    complete_snapshots AS (SELECT * FROM snapshots WHERE is_complete)"""

LABELLED_SCORES = """
    rated AS (
        SELECT *, (probability > 0.5)::INTEGER AS prediction
        FROM score_log
        WHERE label IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1)"""
