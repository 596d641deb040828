"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sortyard.session import CHECKPOINT_DIR, build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.sessions import TIGHT_LIMITS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "sortyard-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of small plans fill the default code cache and create only short-lived objects.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with low size limits, so small tables use the large-table query plans."""
    return create_session(spark, TIGHT_LIMITS)


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    """Run a test with both the default and the large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def example_data() -> Path:
    """Return the directory containing the example tables at each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
