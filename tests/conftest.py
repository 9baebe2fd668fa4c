"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from leasecast.session import build_session
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    """Dataset with hundreds of listings."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Dataset with thousands of listings, enough to train a model."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset ten times the size of the medium dataset."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Dataset with a few hundred edge-case rows and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset with a saved vocabulary, centers and forest; all other tables are empty."""
    tables = dict.fromkeys(awkward_tables.TABLES, []) | awkward_tables.SAVED_MODEL
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
