"""Serve barcode lookups, log the resulting scans, and export data from the store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal, parse_iso
from sortyard.operators import bloom
from sortyard.plans import lookups
from sortyard.plans.audits import fingerprint, verify_and_profile_copy
from sortyard.rules import ROUTE_TTL
from sortyard.schemas import STORE_TABLES
from sortyard.session import checkpoint
from sortyard.sources import exports
from sortyard.sources.feeds import records_between
from sortyard.sources.store import Store
from sortyard.sources.tables import read_table


class ExportRefused(RuntimeError):
    """The routes cannot be exported. ``reason`` is ``stale`` or ``empty``."""

    def __init__(self, reason: str) -> None:
        super().__init__(f"the routes are {reason}")
        self.reason = reason


def answer_lookups(store: Store, requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Answer new lookup requests, log a scan for each hit, and return the answers.

    ``requests`` must have an ``is_stale`` column, as added by ``plans.lookups.with_freshness``.
    """
    lookup_requests = requests.select(
        "request_id", "barcode", "requested_at", "is_stale"
    )
    return record_answers(
        store, lookup_requests, lambda df: lookups.answer(df, routes, like=requests)
    )


def record_answers(
    store: Store, requests: DataFrame, lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``lookup_fn`` to new, deduplicated requests, then store and return the answers.

    Also logs a scan for each hit.
    """
    _log_last_hits(store)
    new_requests = store.answers.unseen(requests.distinct(), "request_id")
    previous_commits = store.answers.commits()
    if previous_commits and new_requests.isEmpty():
        return store.answers.read([])
    answers = store.answers.append(
        lookup_fn(new_requests), f"lookups-{len(previous_commits) + 1}"
    )
    _log_last_hits(store)
    return answers


def log_hits(store: Store, answers: DataFrame, label: str) -> DataFrame:
    """Append a scan for each answer that has a port, using the request timestamp."""
    hits = answers.filter(F.col("port").isNotNull()).withColumnsRenamed(
        {"barcode": "serial_number", "requested_at": "created_at"}
    )
    return store.scans.append(hits, label)


def _log_last_hits(store: Store) -> None:
    # Scans are copied from stored answers under the same commit label, so the next call recovers
    # from a failure between the two writes.
    for commit in store.answers.commits()[-1:]:
        log_hits(store, store.answers.written(commit.label), commit.label)


def export_routes(
    routes: DataFrame,
    refreshes: DataFrame,
    as_of: datetime,
    output_dir: str,
    ttl: timedelta = ROUTE_TTL,
) -> DataFrame:
    """Write all routes to a new ``output_dir`` as JSON objects, and read them back.

    Raises ``ExportRefused`` without writing if the routes are stale at ``as_of`` or empty.
    """
    is_fresh = F.col("refreshed_at").between(
        timestamp_literal(as_of - ttl), timestamp_literal(as_of)
    )
    if refreshes.filter(is_fresh).isEmpty():
        raise ExportRefused("stale")
    routes = checkpoint(routes.select("serial_number", "port"))
    if routes.isEmpty():
        raise ExportRefused("empty")
    exports.write_route_objects(routes, output_dir)
    return exports.read_route_objects(routes.sparkSession, output_dir)


def export_barcode_filter(routes: DataFrame, output_dir: str) -> DataFrame:
    """Write a Bloom filter of the routed barcodes to a new ``output_dir``, and read it back."""
    bloom.build_filter(routes, "serial_number").hint("rebalance").write.parquet(
        output_dir
    )
    return routes.sparkSession.read.schema(bloom.FILTER_SCHEMA).parquet(output_dir)


def export_table(
    spark: SparkSession, data_dir: str, name: str, output_dir: str
) -> DataFrame:
    """Export a stored table to JSON files in a new ``output_dir``.

    Returns totals read back from the files. Computing them fails if the export is incomplete.
    """
    if name not in STORE_TABLES:
        raise ValueError(
            f"{name!r} is no stored table; choose from {', '.join(STORE_TABLES)}"
        )
    df = read_table(spark, data_dir, name)
    source_metrics = Observation()
    exports.write_rows(df.observe(source_metrics, fingerprint(df)), output_dir)
    return verify_and_profile_copy(
        name, source_metrics, exports.read_rows(spark, output_dir, STORE_TABLES[name])
    )


def export_feed_range(
    records: DataFrame, date_from: str | None, date_to: str | None, output_dir: str
) -> DataFrame:
    """Write feed changes between two ISO timestamps to a new ``output_dir``, and read them back.

    Both bounds are required and inclusive. An unparseable bound matches no records.
    """
    if not date_from or not date_to:
        raise ValueError("both date_from and date_to are required")
    start, end = (parse_iso(F.lit(bound)) for bound in (date_from, date_to))
    exports.write_feed_changes(records_between(records, start, end), output_dir)
    return exports.read_feed_changes(records.sparkSession, output_dir)
