"""Table store shared by the ingest, state, routing and serving jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.numbers import constant_array
from sortyard.functions.times import timestamp_literal
from sortyard.operators.latest import high_water_mark
from sortyard.schemas import RECEIPT_SCHEMA, RECEIPTS, STORE_TABLES
from sortyard.session import checkpoint, scratch_folder, run_concurrently
from sortyard.sources.commits import AppendTable, KeyedTable, read_parquet
from sortyard.sources.tables import (
    list_base_paths,
    list_archived_paths,
    list_table_paths,
)

# Provenance columns that jobs add to appended rows to record their source.
_PROVENANCE = {
    "job_queue": ", request_id bigint, date_from timestamp, date_to timestamp, window_type string",
    "ingest_raw": ", fetch_id bigint, response_id bigint, load_id bigint, pos bigint, unit string",
    "ingest_acc": ", source_job bigint",
    "sort_map": "",
    "derived_cache": ", numeration string, state_job bigint, map_job bigint, is_served boolean",
    "scan_log": ", request_id bigint",
}

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_SPARSE_ID_LIMIT = 1 << 62


class AppendOnlyTable:
    """One of the six append-only tables, made up of inherited base rows and appended rows.

    Attributes:
        own: only the appended rows, including their provenance columns.
        has_inherited: whether this table extends an existing base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        inherited_paths: Sequence[str],
        receipt_paths: Sequence[str] = (),
    ) -> None:
        self.name = name
        self.own = AppendTable(
            spark, f"{root}/{name}", STORE_TABLES[name] + _PROVENANCE[name]
        )
        self.has_inherited = bool(inherited_paths)
        self._spark = spark
        self._schema = STORE_TABLES[name]
        self._inherited = list(inherited_paths)
        self._receipts = list(receipt_paths)

    def read(self) -> DataFrame:
        """Read all rows using the table's declared schema."""
        return self._read(
            self._inherited + [commit.path for commit in self.own.commits()]
        )

    def read_with_provenance(self) -> DataFrame:
        """Read all rows, including the provenance columns."""
        paths = self._inherited + [commit.path for commit in self.own.commits()]
        return read_parquet(self._spark, self.own.schema, paths)

    def archived(self) -> DataFrame:
        """Return the receipts for this table's archived rows."""
        receipts = read_parquet(self._spark, RECEIPT_SCHEMA, self._receipts)
        return receipts.filter(F.col("table_name") == self.name)

    def results(self) -> DataFrame:
        """Return ``job_ref`` and ``created_at`` for live and archived rows, not deduplicated."""
        columns = ["job_ref", "created_at"]
        df = self.read().select(columns)
        return df.union(self.archived().select(columns)) if self._receipts else df

    def inherited(self) -> DataFrame:
        """Read the base rows that existed before the first job ran."""
        return self._read(self._inherited)

    def appended_after(self, number: int) -> DataFrame:
        """Read rows appended after commit ``number`` without listing or opening earlier files."""
        return self._read(
            [commit.path for commit in self.own.commits() if commit.number > number]
        )

    def version(self, job_ref: int | None) -> DataFrame:
        """Read one batch, snapshot or map version, skipping the files of other versions."""
        return self.read().filter(F.col("job_ref") == job_ref)

    @cached_property
    def last_inherited_job(self) -> int | None:
        """The maximum ``job_ref`` of the inherited rows, or ``None`` if there are none."""
        return (
            high_water_mark(self.inherited(), "job_ref") if self.has_inherited else None
        )

    def last_id(self) -> int:
        """Return the last assigned id, or 0. Reads only the latest non-empty commit."""
        newest_first = [[commit.path] for commit in reversed(self.own.commits())]
        max_archived_id = (
            high_water_mark(self.archived(), "last_id") if self._receipts else None
        )
        for paths in filter(None, [*newest_first, self._inherited]):
            if (max_id := high_water_mark(self._read(paths), "id")) is not None:
                return (
                    max_id if max_archived_id is None else max(max_id, max_archived_id)
                )
        return max_archived_id or 0

    def append(
        self, df: DataFrame, label: str = "", now: datetime | None = None
    ) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return that commit's rows.

        If ``df`` has no ``id`` column, ids are assigned above the current maximum. They may have
        gaps, but follow row order and need no shuffle. If given, ``now`` sets ``created_at``.
        """
        if label and (committed_df := self.own.written(label)) is not None:
            return committed_df
        if "id" not in df.columns:
            df = _assign_ids(df, self.last_id())
        if now is not None:
            df = df.withColumn("created_at", timestamp_literal(now))
        return self.own.append(df, label)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet(self._spark, self._schema, paths)


def _assign_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Assign increasing ids greater than ``last_id``, in row order.

    Reserving an id range per partition avoids an extra pass. Once half of the id space is used,
    rows are counted per partition and given consecutive ids instead, to avoid overflow.
    """
    df = df.withColumn("id", F.monotonically_increasing_id())
    row_index = F.col("id")
    if last_id >= _SPARSE_ID_LIMIT:
        df = checkpoint(df)
        partition_id = F.shiftright(row_index, _ROW_BITS).cast("int")
        counts = Counter(dict(df.groupBy(partition_id).count().collect()))
        offsets = accumulate(
            (counts[i] for i in range(max(counts, default=0))), initial=0
        )
        row_index = constant_array(list(offsets))[partition_id] + row_index % (
            1 << _ROW_BITS
        )
    return df.withColumn("id", row_index + last_id + 1)


class Store:
    """The tables for one sorter, stored under ``root``.

    Args:
        spark: the Spark session.
        root: the output folder. Existing ``NAME.parquet`` tables there are used as base tables.
        base_dir: a read-only data folder to take the base tables from instead, without copying.
        base_tables: which of the six logs to inherit from ``base_dir``; the others start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_dir: str | None = None,
        base_tables: Collection[str] = tuple(STORE_TABLES),
    ) -> None:
        receipts = list_archived_paths(spark, base_dir or root, RECEIPTS)

        def open_log(name: str) -> AppendOnlyTable:
            if base_dir is None or base_dir == root:
                return AppendOnlyTable(
                    spark, root, name, list_base_paths(spark, root, name), receipts
                )
            if name not in base_tables:
                return AppendOnlyTable(spark, root, name, [])
            return AppendOnlyTable(
                spark, root, name, list_table_paths(spark, base_dir, name), receipts
            )

        self.spark = spark
        self.root = root
        self.jobs = open_log("job_queue")
        self.updates = open_log("ingest_raw")
        self.snapshots = open_log("ingest_acc")
        self.maps = open_log("sort_map")
        self.route_log = open_log("derived_cache")
        self.scans = open_log("scan_log")
        # Last known state per parcel, including parcels absent from the latest snapshot.
        self.state = KeyedTable(
            spark,
            f"{root}/parcel_state",
            "serial_number string, job_ref bigint, updated_at timestamp, id bigint, "
            "numeration string",
            keys=["serial_number"],
            precedence=["job_ref", "updated_at", "id"],
        )
        # Current destination port for each barcode.
        self.routes = KeyedTable(
            spark,
            f"{root}/routes",
            "serial_number string, numeration string, port int, map_job bigint, derivation bigint",
            keys=["serial_number"],
        )
        # Final status of each job (landed, empty, rejected or failed), with the reason.
        self.outcomes = KeyedTable(
            spark,
            f"{root}/job_outcomes",
            "job_ref bigint, status string, reason string, row_count bigint",
            keys=["job_ref"],
        )
        # Final status of each individually ingested response.
        self.response_outcomes = AppendTable(
            spark,
            f"{root}/response_outcomes",
            "response_id bigint, job_ref bigint, status string, reason string, row_count bigint, "
            "created_at timestamp",
        )
        # Final status of each bulk load.
        self.load_outcomes = KeyedTable(
            spark,
            f"{root}/load_outcomes",
            "load_id bigint, status string, reason string, row_count bigint",
            keys=["load_id"],
        )
        # Requests that did not enqueue a job, with the reason.
        self.refused_requests = KeyedTable(
            spark,
            f"{root}/refused_requests",
            "request_id bigint, reason string",
            ["request_id"],
        )
        # Saved responses and response elements that could not be processed during replay.
        self.feed_problems = KeyedTable(
            spark,
            f"{root}/feed_problems",
            "file string, pos int, problem string",
            ["file", "pos"],
        )
        # Batches merged into the state, and a raw log commit up to which everything is merged.
        self.merged_batches = AppendTable(
            spark,
            f"{root}/merged_batches",
            "job_ref bigint, last_id bigint, settled_commit int, created_at timestamp",
        )
        # Route publication times, with the snapshot, map version and state commit used.
        self.refreshes = AppendTable(
            spark,
            f"{root}/refreshes",
            "state_job bigint, map_job bigint, refreshed_at timestamp, scope string, "
            "state_commit int",
        )
        # Every answered lookup, whether or not it was a hit.
        self.answers = AppendTable(
            spark,
            f"{root}/answers",
            "request_id bigint, barcode string, requested_at timestamp, status string, port int",
        )

    def logs(self) -> tuple[AppendOnlyTable, ...]:
        return (
            self.jobs,
            self.updates,
            self.snapshots,
            self.maps,
            self.route_log,
            self.scans,
        )

    def create(self) -> None:
        """Write the schemas of the six logs so they are readable before any job has run."""
        missing = [log.own for log in self.logs() if not log.own.commits()]
        run_concurrently(
            self.spark, lambda table: table.append(table.read([]), "created"), missing
        )

    def job_statuses(self) -> DataFrame:
        """Return ``job_ref`` and ``status`` for each job and individually ingested response."""
        job_df, response_df = (
            table.read() for table in (self.outcomes, self.response_outcomes)
        )
        return job_df.select("job_ref", "status").union(
            response_df.select("job_ref", "status")
        )

    def superseded(self) -> list[str]:
        """List obsolete state, route and outcome folders that new readers no longer need."""
        tables = (
            self.state,
            self.routes,
            self.outcomes,
            self.load_outcomes,
            self.refused_requests,
        )
        return [folder for table in tables for folder in table.superseded()]


def create_scratch_store(
    spark: SparkSession, data_dir: str, *base_tables: str
) -> Store:
    """Create a store in the shared scratch folder, inheriting ``base_tables`` from ``data_dir``."""
    return Store(spark, scratch_folder(spark, "store"), data_dir, base_tables)
