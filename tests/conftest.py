"""Shared fixtures for the Spark session and test data directories."""

import pytest

from starmart.session import temporary_settings
from tests.odd_rows import generate_edge_case_tables
from tests.support import start_session, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    with start_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a small data directory of edge cases: nulls, duplicates, ties and adversarial text."""
    return write_sources(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles use all their partitions, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield
