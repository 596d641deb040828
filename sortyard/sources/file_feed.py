"""A feed published as Parquet files on storage that may fail or stall.

Each window depends on the row groups whose time range it may overlap, and windows that need the
same row group share one read. The timeout covers only that read, and only failed reads are retried.
Spark then parses the timestamps and joins the records to the windows, with no timeout.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sortyard.functions.times import DAY, parse_iso, shift
from sortyard.operators.joins import lookup_join
from sortyard.operators.ranges import overlap_join
from sortyard.session import checkpoint, parallelism, ship_package
from sortyard.sources.feeds import (
    TableFeed,
    filter_valid_windows,
    get_window_bounds,
    with_bad_windows,
)
from sortyard.sources.fetching import DEFAULT_POLICY, FetchPolicy
from sortyard.sources.responses import NO_ANSWER, FetchResult

logger = logging.getLogger(__name__)

_SPLIT_SCHEMA = "file string, row_group int, least string, greatest string"
_RESULT_SCHEMA = (
    "file string, row_group int, record_id bigint, serial_number string, "
    "logistics_point_id bigint, logistics_point_name string, updated_text string"
)
_FIELDS = ["record_id", "serial_number", "logistics_point_id", "logistics_point_name"]
_WHOLE_FILE = -1
_BATCH_ROWS = 10_000


def open_parquet(uri: str) -> pq.ParquetFile:
    try:
        fs, path = FileSystem.from_uri(uri)
    except pa.ArrowInvalid as error:
        # This error is not retryable, so it must not be mistaken for a failed read.
        raise ValueError(
            f"PyArrow cannot open {uri}; let Spark read it as a TableFeed"
        ) from error
    return pq.ParquetFile(path, filesystem=fs)


class FileFeed:
    """A feed of ``feed_records`` read from ``files``, which every executor must be able to open."""

    def __init__(
        self,
        files: Sequence[str],
        policy: FetchPolicy = DEFAULT_POLICY,
        open_file: Callable[[str], pq.ParquetFile] = open_parquet,
    ) -> None:
        self._files = list(files)
        self._reader = _FileReader(policy, open_file)

    def fetch(self, windows: DataFrame) -> FetchResult:
        """Fetch each window, failing it with no records if any of its reads exhausts retries."""
        reader = self._reader
        valid_windows = checkpoint(filter_valid_windows(windows))
        policy = reader.policy
        split_keys = ["file", "row_group"]
        splits = self._parts(windows.sparkSession, *get_window_bounds(valid_windows))
        overlaps = overlap_join(
            valid_windows, splits, ("date_from", "date_to"), ("first_at", "last_at")
        )
        job_splits = checkpoint(overlaps.select("job_ref", *split_keys))

        def read_splits(requests: DataFrame) -> DataFrame:
            return requests.repartition(policy.tasks(requests)).mapInArrow(
                reader.answer, _RESULT_SCHEMA
            )

        # The request columns are populated only for failed reads.
        is_failed = F.col("file").isNotNull()
        rounds = policy.in_waves(
            job_splits.select(split_keys).distinct(), read_splits, is_failed
        )
        failed_splits = lookup_join(
            job_splits,
            rounds[-1].where(is_failed).select(split_keys),
            split_keys,
            "left_semi",
        )
        failed_jobs = failed_splits.groupBy("job_ref").agg(
            F.lit(NO_ANSWER).alias("failure")
        )
        table_feed = TableFeed(
            reduce(DataFrame.union, rounds).where(~is_failed).drop(*split_keys)
        )
        records = table_feed.fetch(
            checkpoint(valid_windows.join(failed_jobs, "job_ref", "left_anti"))
        ).records
        units = valid_windows.select("job_ref").join(failed_jobs, "job_ref", "left")
        return FetchResult(with_bad_windows(units, windows), records)

    def _parts(
        self, spark: SparkSession, earliest: Column, latest: Column
    ) -> DataFrame:
        """List row groups with their time bounds, padded by a day to allow for UTC offsets."""
        ship_package(spark)
        files = spark.createDataFrame(
            pa.table({"file": pa.array(self._files, pa.string())})
        )
        splits = files.repartition(parallelism(spark)).mapInArrow(
            self._reader.list_parts, _SPLIT_SCHEMA
        )
        first_day, last_day = (
            parse_iso(F.concat(F.substring(col_name, 1, 10), F.lit("T00:00:00")))
            for col_name in ("least", "greatest")
        )
        return checkpoint(
            splits.select(
                "file",
                "row_group",
                F.coalesce(shift(first_day, -DAY), earliest).alias("first_at"),
                F.coalesce(shift(last_day, 2 * DAY), latest).alias("last_at"),
            )
        )


class _FileReader:
    """Executor-side reader for Parquet metadata and row groups."""

    def __init__(
        self, policy: FetchPolicy, open_file: Callable[[str], pq.ParquetFile]
    ) -> None:
        self.policy = policy
        self._open = open_file
        self._part_schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))
        self._answer_schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def list_parts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """List row groups. A file with unreadable metadata becomes one split with no time bounds."""
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            try:
                splits = self.policy.attempt(self._row_groups, file)
            except (OSError, pa.ArrowException):
                splits = [{"file": file, "row_group": _WHOLE_FILE}]
            yield pa.RecordBatch.from_pylist(splits, self._part_schema)

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the raw records of each requested split, or the request row if the read fails."""
        schema = self._answer_schema
        for request in (request for batch in batches for request in batch.to_pylist()):
            try:
                records = self.policy.attempt(
                    self._read, request["file"], request["row_group"]
                )
            except (OSError, pa.ArrowException) as error:
                logger.warning("Reading %s failed: %r", request["file"], error)
                yield pa.RecordBatch.from_pylist([request], schema)
                continue
            columns = dict.fromkeys(schema.names, pa.nulls(len(records)))
            columns |= zip(records.column_names, records.columns, strict=True)
            yield from pa.table(columns).cast(schema).to_batches(_BATCH_ROWS)

    def _row_groups(self, file: str) -> list[dict]:
        with self._open(file) as parquet_file:
            metadata = parquet_file.metadata
        column_index = metadata.schema.names.index("updated_text")
        splits = []
        for row_group in range(metadata.num_row_groups):
            stats = metadata.row_group(row_group).column(column_index).statistics
            bounds = {"least": stats.min, "greatest": stats.max} if stats else {}
            splits.append({"file": file, "row_group": row_group, **bounds})
        return splits

    def _read(self, file: str, row_group: int) -> pa.Table:
        with self._open(file) as parquet_file:
            row_groups = (
                range(parquet_file.num_row_groups)
                if row_group == _WHOLE_FILE
                else [row_group]
            )
            return parquet_file.read_row_groups(row_groups, [*_FIELDS, "updated_text"])
