"""Parse LIBSVM text lines: ``label index:value index:value ...`` with 1-based indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from scorewright.frames import prevent_inlining
from scorewright.functions.text import (
    INT_MAX,
    INT_MIN,
    INTEGER,
    NUMBER_PATTERN,
    WHITE_SPACE,
)
from scorewright.sources import VALID

# Lines with these statuses contain no data, so they are neither loaded nor quarantined.
SKIPPED = ("blank", "comment")

_SPACE = f"[{WHITE_SPACE}]"
_TOKEN = f"[^{WHITE_SPACE}]"

# The possessive quantifier avoids a regex stack overflow on lines with thousands of pairs.
_WELL_FORMED_PATTERN = rf"\A{NUMBER_PATTERN}(?:{_SPACE}+{INTEGER}:{NUMBER_PATTERN})*+\z"


def parse_sparse_lines(lines_df: DataFrame, counts_only: bool = False) -> DataFrame:
    """Parse raw LIBSVM lines, adding ``label``, ``features`` and ``status``.

    The status is the first match among ``blank``, ``comment``, ``bad_label``, ``bad_pair``,
    ``bad_index`` and ``valid``. With ``counts_only``, a valid line with a negative value is marked
    ``valid_signed`` instead, to exclude it from count-based models. Explicit zeros are preserved.
    """
    strip_values_expr = f"regexp_replace(text, ':{_TOKEN}+', '')"
    tokens_df = (
        lines_df.selectExpr("*", f"btrim(line, '{WHITE_SPACE}') as text")
        .selectExpr(
            "*",
            f"regexp_extract(text, '^{_TOKEN}*', 0) as label_text",
            f"text rlike r'{_WELL_FORMED_PATTERN}' as is_well_formed",
        )
        .selectExpr(
            "*",
            rf"""case when label_text rlike r'\A{NUMBER_PATTERN}\z'
                 then case double(label_text) when 0 then 0d when 1 then 1d end end as label""",
            _numbers_after_label("numbered", strip_values_expr, f"{_SPACE}+"),
            _numbers_after_label("values", "text", f"{_SPACE}+[^:]+:"),
        )
    )
    status = expr(f"""case
            when text = '' then 'blank'
            when startswith(text, '#') then 'comment'
            when label is null then 'bad_label'
            when not is_well_formed
                or array_min(numbered) < {INT_MIN} or array_max(numbered) > {INT_MAX}
                or array_min(values) = double('-inf') or array_max(values) = double('inf')
                then 'bad_pair'
            when array_min(numbered) < 1 or numbered != sort_array(array_distinct(numbered))
                then 'bad_index'
            when {counts_only} and array_min(values) < 0 then 'valid_signed'
            else '{VALID}'
        end as status""")
    indices_expr = "transform(numbered, index -> try_cast(index - 1 as int))"
    features = expr(f"struct({indices_expr} as indices, values) as features")
    parsed_df = tokens_df.select(*lines_df.columns, "label", features, status)
    return parsed_df.withColumn("status", prevent_inlining(col("status")))


def _numbers_after_label(alias: str, text_expr: str, separator: str) -> str:
    tokens_expr = f"slice(split({text_expr}, '{separator}'), 2, octet_length(text))"
    return f"if(is_well_formed, cast({tokens_expr} as array<double>), null) as {alias}"
