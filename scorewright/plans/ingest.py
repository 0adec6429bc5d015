"""Loading and validating raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from scorewright.frames import cached, create_small_dataframe
from scorewright.functions.vectors import dense_features, required_num_features, quoted
from scorewright.operators.screening import (
    rejected_lines,
    filter_valid,
    drop_parsed_text,
)
from scorewright.run import Run
from scorewright.sources import catalog, csv_lines, sparse_lines


def csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV lines into a typed table and return its rows with a feature array column.

    Writes ``customers``, with one column per header name, and ``quarantine``, with all invalid
    lines except blanks and headers. Lines and customers are not deduplicated.
    """
    run = Run(spark, "csv_load", output_dir)
    with cached(drop_parsed_text(catalog.customer_lines(spark, data_dir))) as parsed_df:
        columns = csv_lines.infer_load_schema(parsed_df, catalog.CUSTOMER_CSV_LAYOUT)
        customers_df = run.save("customers", csv_lines.typed_rows(parsed_df, columns))
        run.save("quarantine", rejected_lines(parsed_df, csv_lines.SKIPPED_STATUSES))
    id_col, *feature_cols, target_col = columns
    return customers_df.select(
        "line_id",
        col(quoted(id_col)).cast("bigint").alias("id"),
        dense_features(feature_cols).alias("features"),
        col(quoted(target_col)).cast("int").alias("target"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the CSV schema from all lines, and count empty and non-numeric values per column.

    A single non-numeric value makes a column a ``string``, which would exclude it from every model.
    """
    columns = csv_lines.infer_columns(
        catalog.customer_lines(spark, data_dir), catalog.CUSTOMER_CSV_LAYOUT
    )
    return create_small_dataframe(
        spark,
        columns,
        "column_no int, column_name string, inferred_type string, n_empty bigint, n_text bigint",
    )


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line number for each CSV file and status."""
    return _file_report(catalog.customer_lines(spark, data_dir))


def sparse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sparse lines as labelled vectors with zero-based indices and a shared, inferred size.

    Writes the result to ``vectors``, and all invalid lines except blanks and comments to
    ``quarantine``.
    """
    run = Run(spark, "sparse_load", output_dir)
    with cached(drop_parsed_text(catalog.usage_lines(spark, data_dir))) as parsed_df:
        valid_df = filter_valid(parsed_df)
        (n_features,) = valid_df.agg(required_num_features()).first()
        run.save("quarantine", rejected_lines(parsed_df, sparse_lines.SKIPPED))
        vectors_df = valid_df.select(
            "line_id",
            "label",
            lit(n_features).alias("width"),
            "features.indices",
            col("features.values").alias("entries"),
        )
        return run.save("vectors", vectors_df)


def sparse_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sparse file's lines by status, including lines invalid for count-based models."""
    return _file_report(catalog.usage_lines(spark, data_dir, counts_only=True))


def _file_report(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.groupBy("file_name", "status").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
