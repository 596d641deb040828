"""Fixtures for query tests on small inputs with hand-computed results, including boundary cases."""

from __future__ import annotations

import pytest

from tests.support.frames import write_tables


@pytest.fixture
def given(spark, tmp_path_factory):
    """Provide a factory that writes tables to a temp directory and returns a query runner."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path_factory.mktemp("worked"), **tables)
        return lambda query, *args: query(spark, data_dir, *args)

    return make_query_runner
