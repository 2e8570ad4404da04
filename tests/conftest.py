"""Shared fixtures for the Spark session and input data."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import town
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("warehouse"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all input tables of the small town dataset, including edge cases; return the path."""
    return write_tables(tmp_path_factory.mktemp("town"), **town.tables())
