"""Shared fixtures: the Spark session and the data directories used across test modules."""

import os

import pytest

from docktide.session import build_session
from tests import awkward, golden
from tests.support import write_tables

TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # Vectored reads bypass the byte counters that the tests use to measure file I/O.
    "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
    # A UTC+05:45 offset exposes any result that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("docktide tests", "local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset: about 100,000 readings from ten networks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("golden"),
        raw_status=golden.READINGS,
        raw_info=golden.STATIONS,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
