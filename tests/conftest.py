"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from tallyworks.session import build_session
from tests import odd_tables
from tests.support import create_data_dir, small_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The suite runs thousands of tiny queries, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Data folder of realistic tables with a few hundred corpus files and roughly ten thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Data folder of small edge-case tables, each split across several part files."""
    return create_data_dir(
        tmp_path_factory.mktemp("odd"), parts=4, **odd_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data folder in which every table exists but is empty."""
    return create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Run the test under `small_limits`."""
    with small_limits(spark):
        yield
