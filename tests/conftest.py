"""Shared Spark session and dataset fixtures."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import settings

from basketworks.session import get_or_create_session
from basketworks.sources.warehouse import Warehouse
from tests.support.shop import make_edge_case_dataset, write_tables

# The suite runs thousands of tiny jobs, too short to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_or_create_session(
        "tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "stored tables"), f"shop_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def samples():
    """Root directory of the sample data at all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of a small retail dataset covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_dataset())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(samples, odd_dir, empty_dir):
    """Directories of the datasets that every query is tested against."""
    return [str(samples / "sf0.001"), odd_dir, empty_dir]


@pytest.fixture(scope="session")
def larger_dir(samples):
    """Directory of a sample large enough to evaluate estimates and models."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def all_dirs(data_dirs, larger_dir):
    return [*data_dirs, larger_dir]
