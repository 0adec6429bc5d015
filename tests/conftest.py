"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorewright import Run
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, "test", str(tmp_path / "output"))


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def unusable_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("unusable"), made_up.invalid_tables()
    )


@pytest.fixture(scope="session")
def one_class_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("one_class"), made_up.single_class_tables()
    )
