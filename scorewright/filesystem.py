"""Directory and table I/O for any file system that Spark supports."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark's defaults, set explicitly because table overwrite and recovery depend on them.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory if missing and return its qualified path (see :func:`qualify_path`)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_table(
    table: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    writer = table.write.mode("overwrite").options(**_WRITE_OPTIONS)
    writer.parquet(folder, partitionBy=list(partition_by))
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> str:
    """Write a small file and return its qualified path (see :func:`qualify_path`)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(data)
    return qualify_path(spark, path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a completed :func:`write_table`."""
    return exists(spark, join(folder, "_SUCCESS"))


def claim_output_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Mark a directory as a job's output, so that the job only overwrites its own tables."""
    marker = f"_OUTPUT_OF_{name}"
    entries = list_dir(spark, folder)
    if marker not in entries:
        if entries:
            raise FileExistsError(
                f"{folder} is neither empty nor an earlier output of {name}"
            )
        write_bytes(spark, join(folder, marker), b"")
    return folder


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a temporary directory, shared by all executors and deleted on application exit."""
    folder = join(_get_shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"on a cluster, pass an output folder or set {CHECKPOINT_DIR_KEY} to shared storage"
        )
    # In local mode all tasks run on this machine, so they can share its temp directory.
    return Path(tempfile.gettempdir()).as_uri()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
