"""Command-line helpers for starting a Spark application and writing its result."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorewright.errors import UnusableDataError
from scorewright.run import Run


def add_output_option(parser: argparse.ArgumentParser) -> None:
    """Add the required ``--output`` option for a command's output directory."""
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result and the other tables of this command",
    )


@contextmanager
def application(name: str) -> Iterator[SparkSession]:
    """Yield a SparkSession for one command. Master and resources are set by ``spark-submit``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorewright").setLevel(logging.INFO)
    with SparkSession.builder.appName(f"scorewright {name}").getOrCreate() as spark:
        try:
            yield spark
        except (UnusableDataError, FileExistsError) as error:
            raise SystemExit(f"{name}: {error}") from error


def deliver(run: Run, result: DataFrame) -> None:
    """Write a command's ``result`` and print its first rows."""
    run.save("result", result).show(truncate=60)
