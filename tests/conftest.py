"""Shared fixtures for the SparkSession and the input and output directories."""

import os
from pathlib import Path

import pytest

from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.sessions import local_session
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="module")
def spark(tmp_path_factory):
    with local_session(tmp_path_factory.mktemp("shared")) as session:
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample dataset of about 10,000 assets."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
