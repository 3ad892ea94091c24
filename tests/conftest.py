"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from creditloom.session import NEW_SESSION_SETTINGS
from tests.edge_data import write_edge_tables

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=NEW_SESSION_SETTINGS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a small, realistic sample of all input tables."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the directory of a 10x larger sample, for accuracy tests."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with boundary values, nulls, duplicates and hot keys, and return their directory."""
    return write_edge_tables(tmp_path_factory.mktemp("edge"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
