"""Base class for streaming jobs: checkpointing, triggers and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sortyard.functions.times import MILLISECOND


class StreamJob(ABC):
    """A streaming job that applies micro-batches to tables under ``folder``.

    The checkpoint is stored in the same folder, so a new job on it resumes from the previous run.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, stream: DataFrame, folder: str) -> None:
        self.spark = stream.sparkSession
        self._stream = stream
        self._checkpoint = f"{folder}/checkpoints/{self.name}"

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch. An interrupted batch is replayed with the same ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` if omitted."""
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(
                lambda batch, batch_id: self.apply(batch, f"{self.name}-{batch_id}")
            )
        )
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{every // MILLISECOND} milliseconds"
            )
        with _override_conf(self.spark, self.settings):
            return writer.start()

    def run(self) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start().awaitTermination()
        return self.result()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    # A query copies the session config on start, so the originals can be restored immediately.
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
