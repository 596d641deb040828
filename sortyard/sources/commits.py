"""Parquet sinks with atomic, idempotent writes.

Each write goes to a new directory and is committed only once Spark creates its ``_SUCCESS`` marker,
so readers never see a partial write. An optional label acts as an idempotency key: repeating a
label is a no-op. Files are never overwritten or deleted, which keeps concurrent reads valid and
also works on object stores. A table must have only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortyard.operators.latest import high_water_mark, latest_per_key, value_ranges
from sortyard.sources.files import glob_paths

_COMMIT_FOLDER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)_(?P<kind>part|full)_(?P<label>[^_/]*)_\w+)/"
)

# A keyed table checks whether to compact each time this many commits accumulate.
_COMPACTION_INTERVAL = 16

_KEY_RANGES = 16


class Commit(NamedTuple):
    """A completed write. A full commit is a table snapshot that supersedes all earlier commits."""

    number: int
    label: str
    is_full: bool
    path: str


def list_commits(
    spark: SparkSession, table_path: str, number: int | None = None
) -> list[Commit]:
    """List a table's commits, oldest first, optionally filtered by commit ``number``."""
    prefix = "" if number is None else f"{number:08d}_"
    matches = map(
        _COMMIT_FOLDER_PATTERN.match,
        glob_paths(spark, f"{table_path}/{prefix}*/_SUCCESS"),
    )
    return sorted(
        Commit(
            int(match["number"]), match["label"], match["kind"] == "full", match["path"]
        )
        for match in matches
        if match
    )


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read ``paths`` with an explicit schema, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Project ``df`` onto ``schema``, filling missing columns with nulls."""
    return df.to(StructType.fromDDL(schema))


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Cached commits are not checked again."""
        cached = self._known
        while new_commits := list_commits(
            self.spark, self.path, cached[-1].number + 1 if cached else None
        ):
            cached = self._known = cached + new_commits
        return cached

    def last_commit(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def written(self, label: str) -> DataFrame | None:
        """Return the rows committed under ``label``, or None if there is no such commit."""
        return self._written(self.commits(), label)

    def _written(self, commits: Sequence[Commit], label: str) -> DataFrame | None:
        paths = [commit.path for commit in commits if label and commit.label == label]
        return read_parquet(self.spark, self.schema, paths) if paths else None

    def _write(self, df: DataFrame, label: str, kind: str) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits and hyphens: {label!r}"
            )
        commits = self.commits()
        if (committed_df := self._written(commits, label)) is not None:
            return committed_df
        commit_number = commits[-1].number + 1 if commits else 1
        commit_path = (
            f"{self.path}/{commit_number:08d}_{kind}_{label}_{uuid.uuid4().hex[:12]}"
        )
        writer = self._writer(df, commit_number)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit_path)
        return read_parquet(self.spark, self.schema, [commit_path])

    def _writer(self, df: DataFrame, commit_number: int) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write


class AppendTable(_Table):
    """An append-only table."""

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given ``commits`` (default: all). Later writes do not affect the result."""
        selected = self.commits() if commits is None else commits
        return read_parquet(
            self.spark, self.schema, [commit.path for commit in selected]
        )

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return the commit's rows."""
        return self._write(df, label, "part")

    def greatest(self, column: Column | str) -> int | None:
        """Return the maximum of an integer column, or None if the table is empty."""
        commits = self.commits()
        return high_water_mark(self.read(commits), column) if commits else None

    def unseen(self, df: DataFrame, key: str, among: Column | bool = True) -> DataFrame:
        """Anti-join ``df`` on its unique integer ``key`` against table rows matching ``among``.

        The incoming keys are summarized as a few narrow ranges, and only overlapping files are
        read. With increasing keys this skips most of the table, even with a late-arriving key.
        """
        commits = self.commits()
        if not commits:
            return df
        in_key_ranges = F.lit(False)
        for lower, upper in value_ranges(df, key, _KEY_RANGES):
            in_key_ranges |= F.col(key).between(lower, upper)
        existing_keys = (
            self.read(commits).filter(in_key_ranges & among).select(key).distinct()
        )
        return df.join(existing_keys, key, "left_anti")


class PartitionedTable(AppendTable):
    """An append-only table partitioned by an integer ``period`` expression, such as the day."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column
    ) -> None:
        super().__init__(spark, path, schema)
        self._period = period

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        return self._with_periods(self.commits() if commits is None else commits).drop(
            "period"
        )

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        return super().append(df, label).drop("period")

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        """Read the given ``periods``, pruning all other partitions."""
        df = self._with_periods(self.commits())
        return df.filter(F.col("period").isin(list(periods))).drop("period")

    def _with_periods(self, commits: Sequence[Commit]) -> DataFrame:
        schema = f"{self.schema}, period bigint"
        paths = [commit.path for commit in commits]
        # Without this option, Spark rejects partitions spread across multiple base paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", "true"
        )
        return reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)

    def _writer(self, df: DataFrame, commit_number: int) -> DataFrameWriter:
        output_df = conform_to_schema(df, self.schema).withColumn(
            "period", self._period
        )
        return output_df.hint("rebalance", "period").write.partitionBy("period")


class KeyedTable(_Table):
    """A merge-on-read table with one row per key.

    An upsert writes only the incoming rows. Readers deduplicate by key, keeping the row with the
    highest ``precedence`` values and breaking ties by the latest commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = keys
        self._order = [*precedence, "_commit"]

    def read(self, prune: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Return the current row for each key. Later writes do not affect the result.

        Deduplication requires a shuffle. ``prune`` may filter out unneeded rows beforehand, as
        long as it never keeps a row that is superseded by one it drops.
        """
        live_commits = self._live()
        df = self._read(live_commits)
        if len(live_commits) > 1:
            df = latest_per_key(prune(df) if prune else df, self._keys, self._order)
        return conform_to_schema(df, self.schema)

    def written_after(self, commit_number: int) -> DataFrame:
        """Return all rows committed after ``commit_number``, including superseded rows."""
        return self._read(
            [commit for commit in self.commits() if commit.number > commit_number]
        )

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``df`` (one row per key) unless ``label`` exists, and return the commit's rows."""
        self._compact_if_due()
        return self._write(df, label, "part")

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table with ``df`` unless ``label`` exists, and return the commit's rows."""
        return self._write(df, label, "full")

    def superseded(self) -> list[str]:
        """List commit paths that new readers no longer need, for the storage owner to expire."""
        live_commits = self._live()
        return [commit.path for commit in self.commits() if commit < live_commits[0]]

    def _live(self) -> list[Commit]:
        commits = self.commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.is_full), default=0
        )
        return commits[start:]

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        return read_parquet(self.spark, f"{self.schema}, _commit int", paths)

    def _writer(self, df: DataFrame, commit_number: int) -> DataFrameWriter:
        return (
            conform_to_schema(df, self.schema)
            .withColumn("_commit", F.lit(commit_number))
            .write
        )

    def _compact_if_due(self) -> None:
        # Waiting until the deltas are as large as the base keeps the total rewrite cost linear.
        live_commits = self._live()
        if live_commits and len(live_commits) % _COMPACTION_INTERVAL == 0:
            if (
                self._read(live_commits[1:]).count()
                >= self._read(live_commits[:1]).count()
            ):
                self.replace(self.read())
