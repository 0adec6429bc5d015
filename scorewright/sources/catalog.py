"""Source tables in a data directory, each a Parquet file or directory named ``NAME.parquet``.

``satisfaction``      labelled customers: ``id``, numeric features and ``target``
``satisfaction_csv``  raw CSV lines of labelled customers, including headers
``sparse_lines``      raw lines of labelled service usage in LIBSVM format
``customer_feed``     unlabelled feature snapshots to be scored
``score_log``         held-out rows scored by previous runs
``model_runs``        metadata for those runs
``linear_models``     stored logistic models with their scaling parameters
``tree_models``       stored trees and ensembles
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewright import filesystem
from scorewright.functions.numeric import predicted_class
from scorewright.sources.csv_lines import CsvLayout, parse_csv_lines
from scorewright.sources.feature_tables import (
    labelled_rows,
    feature_names_except,
    assemble_features,
)
from scorewright.sources.sparse_lines import parse_sparse_lines

CUSTOMER_CSV_LAYOUT = CsvLayout(n_features=320)
SNAPSHOT_COLUMNS = ("snapshot_id", "id", "taken_at", "received_at")

_FEATURES_SCHEMA = ", ".join(
    f"f{n:03d} {'int' if n < 204 else 'double'}" for n in range(1, 321)
)
_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
DECLARED_SCHEMAS = {
    "satisfaction": f"id bigint, {_FEATURES_SCHEMA}, target int",
    "satisfaction_csv": _LINES_SCHEMA,
    "sparse_lines": _LINES_SCHEMA,
    "customer_feed": "snapshot_id bigint, id bigint, taken_at timestamp_ntz, "
    f"received_at timestamp_ntz, {_FEATURES_SCHEMA}",
    "score_log": "score_id bigint, run_id bigint, id bigint, scored_at timestamp_ntz, "
    "raw_score double, probability double, label int",
}

# Maximum files per micro-batch, so a large backlog is processed and committed incrementally.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(filesystem.join(data_dir, f"{table_name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, using the declared schema if it has no data files yet."""
    entries = filesystem.list_dir(
        spark, filesystem.join(data_dir, f"{table_name}.parquet")
    )
    has_files = any(not entry.startswith(("_", ".")) for entry in entries)
    schema = (
        read_table(spark, data_dir, table_name).schema
        if has_files
        else DECLARED_SCHEMAS[table_name]
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(filesystem.join(data_dir, f"{{{table_name}}}.parquet"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``satisfaction`` as ``id``, ``target``, ``features``, ``label`` and ``status``."""
    df = read_table(spark, data_dir, "satisfaction")
    return labelled_rows(
        assemble_features(df, feature_names_except(df, "id", "target"))
    )


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse ``satisfaction_csv``."""
    return parse_csv_lines(
        read_table(spark, data_dir, "satisfaction_csv"), CUSTOMER_CSV_LAYOUT
    )


def usage_lines(
    spark: SparkSession, data_dir: str, counts_only: bool = False
) -> DataFrame:
    """Read and parse ``sparse_lines``."""
    return parse_sparse_lines(read_table(spark, data_dir, "sparse_lines"), counts_only)


def snapshot_feature_names(feed_df: DataFrame) -> list[str]:
    """Return the feature column names of ``customer_feed``."""
    return feature_names_except(feed_df, *SNAPSHOT_COLUMNS)


def filter_labelled_scores(score_log_df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a valid probability, and add ``score`` and ``prediction``."""
    probability = col("probability")
    labelled_df = score_log_df.where(
        col("label").isin(0, 1) & probability.between(0.0, 1.0)
    )
    return labelled_df.withColumns(
        {"score": probability, "prediction": predicted_class(probability)}
    )
