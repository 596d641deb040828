"""Replay a folder of saved responses, one JSON array per file, in place of the upstream feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.numbers import parse_integer
from sortyard.operators.ranges import range_join
from sortyard.session import checkpoint
from sortyard.sources.feeds import to_successful_units, filter_valid_windows
from sortyard.sources.responses import FetchResult, parse_bodies
from sortyard.sources.whole_files import read_whole_files


class SavedResponseFeed:
    """A feed that serves each window from the files in ``folder``, excluding subfolders.

    A record's ``pos`` is its index in the file's array. Its ``response_id`` is the numeric file
    stem, as in ``17.json``, or a hash of the file name if the stem is not an integer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        stem = F.substring_index("file", ".", 1)
        response_id = F.coalesce(parse_integer(stem, "bigint"), F.xxhash64("file"))
        bodies = read_whole_files(spark, folder).select(
            "file",
            response_id.alias("response_id"),
            (F.length("content") == 0).alias("is_empty"),
            F.col("content").cast("string").alias("body"),
        )
        self._files, records = parse_bodies(bodies, ["file", "response_id", "is_empty"])
        self._elements = records.drop("is_empty")

    def fetch(self, windows: DataFrame) -> FetchResult:
        records = self._elements.drop("file").withColumn(
            "fetch_id", F.col("response_id")
        )
        matched = range_join(
            records, filter_valid_windows(windows), "updated_at", "date_from", "date_to"
        )
        return FetchResult(to_successful_units(windows), checkpoint(matched))

    def problems(self) -> DataFrame:
        """Report files that are not JSON arrays and the ``pos`` of records with no valid timestamp."""
        problem = F.when(F.col("is_empty"), "empty_file").otherwise("not_an_array")
        failed_files = self._files.filter(F.col("failure").isNotNull())
        file_errors = failed_files.select(
            "file", F.lit(None).alias("pos"), problem.alias("problem")
        )
        invalid_records = self._elements.filter(F.col("updated_at").isNull())
        return file_errors.union(
            invalid_records.select("file", "pos", F.lit("bad_updated_at"))
        )
