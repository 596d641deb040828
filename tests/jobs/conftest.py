from __future__ import annotations

import pytest

from tests.support.sorter import Sorter


@pytest.fixture
def sorter(spark, tmp_path) -> Sorter:
    return Sorter(spark, tmp_path / "store")


@pytest.fixture
def store(sorter):
    return sorter.store
