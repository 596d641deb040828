"""Split a store into a compacted store with identical routing and an archive of the other rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal, shift
from sortyard.operators.flags import with_flag
from sortyard.operators.latest import high_water_mark, latest_per_key
from sortyard.plans.maps import get_latest_version
from sortyard.plans.state import PARCEL, UPDATE_ORDER, get_queue_time
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.schemas import RECEIPT_SCHEMA, RECEIPTS
from sortyard.session import checkpoint, run_concurrently
from sortyard.sources.commits import AppendTable
from sortyard.sources.store import AppendOnlyTable, Store
from sortyard.sources.tables import get_archive_folder

# (child table, foreign key column, parent table)
_FOREIGN_KEYS = (
    ("ingest_raw", "job_ref", "job_queue"),
    ("ingest_acc", "job_ref", "job_queue"),
    ("sort_map", "job_ref", "job_queue"),
    ("derived_cache", "acc_ref", "ingest_acc"),
    ("derived_cache", "sortmap_ref", "sort_map"),
)


class BrokenReference(ValueError):
    """A retained row references a missing row, so the new store was not published."""


def split_store(
    source: Store,
    target_dir: str,
    archive_dir: str,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Copy the rows required for routing to a new store, and all other rows to an archive.

    Retains all jobs, each parcel's latest update, snapshot row and route, the latest map, scans
    that still exclude a parcel, and rows referenced by a retained route. Receipts for archived
    rows keep their jobs marked complete and prevent id reuse. The source is only read, and must
    not be written to during the split.

    The job table is written last, after foreign key validation, and that write publishes the new
    store. Until then, an interrupted run can be retried.

    Returns the ``table_name``, ``row_id`` and ``only_referenced`` flag of each retained row.
    """
    spark = source.spark
    source_tables = {table.name: table for table in source.logs()}
    if len({source.root, target_dir, archive_dir}) < 3:
        raise ValueError("the source, the new store and the archive need a folder each")
    label = "split-" + "-".join(
        map(str, run_concurrently(spark, AppendOnlyTable.last_id, source.logs()))
    )
    target = Store(spark, target_dir)
    archive_tables = {table.name: table for table in Store(spark, archive_dir).logs()}

    def write_retained(name: str, schema: str, df: DataFrame) -> DataFrame:
        table = AppendTable(spark, get_archive_folder(target_dir, name), schema)
        if any(commit.label != label for commit in table.commits()):
            raise ValueError(f"{target_dir} was split off a store with other rows")
        return table.append(df, label)

    def split_table(name: str, retained_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        table = source_tables[name]
        is_retained = F.isnotnull("only_referenced")
        flagged = with_flag(
            table.read_with_provenance(), retained_ids, "id", "only_referenced"
        )
        retained = write_retained(
            name,
            f"{table.own.schema}, only_referenced boolean",
            flagged.filter(is_retained),
        )
        archived = archive_tables[name].append(flagged.filter(~is_retained), label)
        return retained, _receipts(table, archived)

    ids_by_table = _get_retained_ids_by_table(source, retention)
    splits = dict(
        zip(
            ids_by_table,
            run_concurrently(
                spark, lambda name: split_table(name, ids_by_table[name]), ids_by_table
            ),
        )
    )
    retained_tables = {name: retained for name, (retained, _) in splits.items()}
    _check_foreign_keys(retained_tables | {"job_queue": source.jobs.read()})
    # A batch merged together with later ones has no snapshot, but still counts as complete.
    merged_batches = source.merged_batches.read()
    merged_batches = merged_batches.select(
        F.lit("ingest_acc"), "job_ref", "created_at", F.lit(None)
    )
    receipts = [*(receipt for _, receipt in splits.values()), merged_batches]
    write_retained(RECEIPTS, RECEIPT_SCHEMA, reduce(DataFrame.union, receipts))
    _copy_working_tables(source, target, label)
    write_retained("job_queue", source.jobs.own.schema, source.jobs.inherited())
    if source.jobs.own.commits():
        target.jobs.append(source.jobs.own.read(), label)

    retained_tables["job_queue"] = _select_retained_ids(
        Store(spark, target_dir).jobs.read()
    )
    manifests = (
        df.select(
            F.lit(name).alias("table_name"),
            F.col("id").alias("row_id"),
            "only_referenced",
        )
        for name, df in retained_tables.items()
    )
    return reduce(DataFrame.union, manifests)


def _select_retained_ids(
    df: DataFrame, id_col: str = "id", only_referenced: bool = False
) -> DataFrame:
    return df.select(
        F.col(id_col).alias("id"), F.lit(only_referenced).alias("only_referenced")
    )


def _get_retained_ids_by_table(
    store: Store, retention: Retention
) -> dict[str, DataFrame]:
    """Return ``id`` and ``only_referenced`` for the rows to retain in each table except jobs."""

    def get_latest_ids(table: AppendOnlyTable, *order_by: str) -> DataFrame:
        return _select_retained_ids(
            latest_per_key(table.read().select(*PARCEL, *order_by), PARCEL, order_by)
        )

    def union_retained_ids(*id_dfs: DataFrame) -> DataFrame:
        by_id = reduce(DataFrame.union, id_dfs).groupBy("id")
        return by_id.agg(F.bool_and("only_referenced").alias("only_referenced"))

    routes = store.route_log.read().select(*PARCEL, "id", "acc_ref", "sortmap_ref")
    served_routes = checkpoint(latest_per_key(routes, PARCEL, ["id"]).drop(*PARCEL))
    snapshots = store.snapshots.read().select(*PARCEL, "job_ref", "id")
    latest_snapshot_rows = latest_per_key(
        snapshots, PARCEL, ["job_ref", "id"], last_id=F.max("id")
    )
    scans = store.scans.read()
    if as_of := get_queue_time(
        store.jobs.read(), high_water_mark(store.updates.read(), "job_ref")
    ):
        scans = scans.filter(
            F.col("created_at")
            >= shift(timestamp_literal(as_of), -retention.scan_window)
        )
    return {
        "ingest_raw": get_latest_ids(store.updates, *UPDATE_ORDER),
        "ingest_acc": union_retained_ids(
            _select_retained_ids(
                latest_snapshot_rows.select(
                    F.explode(F.array("id", "last_id")).alias("id")
                )
            ),
            _select_retained_ids(served_routes, "acc_ref", only_referenced=True),
        ),
        "sort_map": union_retained_ids(
            _select_retained_ids(get_latest_version(store.maps.read())),
            _select_retained_ids(served_routes, "sortmap_ref", only_referenced=True),
        ),
        "derived_cache": _select_retained_ids(served_routes),
        "scan_log": _select_retained_ids(scans),
    }


def _receipts(table: AppendOnlyTable, archived: DataFrame) -> DataFrame:
    """Return the existing receipts of ``table`` plus new ones for its ``archived`` rows."""
    job_ref = F.col("job_ref") if "job_ref" in archived.columns else F.lit(None)
    by_job = archived.groupBy(
        F.lit(table.name).alias("table_name"), job_ref.alias("job_ref")
    )
    return table.archived().union(by_job.agg(F.min("created_at"), F.max("id")))


def _check_foreign_keys(tables: dict[str, DataFrame]) -> None:
    dangling_refs = (
        tables[child]
        .select(
            F.col(column).alias("id"), F.lit(f"{child}.{column}").alias("reference")
        )
        .dropna()
        .distinct()
        .join(tables[parent], "id", "left_anti")
        for child, column, parent in _FOREIGN_KEYS
    )
    if violation := reduce(DataFrame.union, dangling_refs).first():
        raise BrokenReference(
            f"{violation.reference} names {violation.id}, which does not exist"
        )


def _copy_working_tables(source: Store, target: Store, label: str) -> None:
    """Copy a live store's working tables so that its jobs can resume in the target store."""
    for name in ("state", "routes", "outcomes", "load_outcomes", "refused_requests"):
        if (table := getattr(source, name)).commits():
            getattr(target, name).replace(table.read(), label)
    for name in ("response_outcomes", "answers", "refreshes"):
        if (table := getattr(source, name)).commits():
            # Dropping the scope forces the next route refresh to be full rather than incremental.
            getattr(target, name).append(table.read().drop("scope"), label)
