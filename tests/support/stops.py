"""Inject a failure into each of a job's writes to simulate a cluster crash."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter

_FAILURE_MESSAGE = "stopped by the test"
_MAX_ATTEMPTS = 25


class _InjectedFailure(Exception):
    pass


def run_with_injected_failures(job: Callable[[], DataFrame]) -> DataFrame:
    """Retry ``job`` until it succeeds, failing each write on its first attempt.

    A failed write leaves a corrupt file behind, so any reader that picks it up also fails.
    """
    original_write = DataFrameWriter.parquet
    attempted_writes: set[tuple[Path, str]] = set()

    def fail_first_write(writer: DataFrameWriter, path: str) -> None:
        output_dir = Path(path)
        table_and_label = (output_dir.parent, output_dir.name.split("_")[2])
        if table_and_label in attempted_writes:
            return original_write(writer, path)
        attempted_writes.add(table_and_label)
        output_dir.mkdir(parents=True)
        (output_dir / "part-0.parquet").write_text("half a file, made up for the test")
        raise _InjectedFailure(_FAILURE_MESSAGE)

    with mock.patch.object(DataFrameWriter, "parquet", fail_first_write):
        for _ in range(_MAX_ATTEMPTS):
            try:
                result_df = job()
            except (_InjectedFailure, StreamingQueryException) as error:
                if _FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert attempted_writes, "the job wrote nothing"
                return result_df
    raise AssertionError("the job finds something new to write at every start")
