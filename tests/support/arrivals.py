"""Simulate files arriving in a data directory while streams read from it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.frames import make_arrow_table


def append_table_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Atomically add a Parquet file of ``rows`` to a table, so readers never see a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), data_dir / "incoming")
    (data_dir / "incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
