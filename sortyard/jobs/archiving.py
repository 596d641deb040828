"""Compact snapshot history that keeps every snapshot queryable without storing it in full.

Both jobs use run-length encoding: each run is a range of batches over which a parcel's row is
unchanged. Use ``plans.history.snapshot_from_runs`` to reconstruct an individual snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sortyard.plans import history
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.sources.commits import KeyedTable
from sortyard.sources.store import Store


def get_replayed_history_table(store: Store) -> KeyedTable:
    """Return the output table of ``replay_history``."""
    return _get_history_table(store, "replayed_history", "source_job")


def get_compacted_history_table(store: Store) -> KeyedTable:
    """Return the output table of ``compact_snapshots``."""
    return _get_history_table(store, "compacted_history", "snapshots")


def replay_history(store: Store, retention: Retention = DEFAULT_RETENTION) -> DataFrame:
    """Rebuild the snapshot history from the raw log, as if every batch had been merged in order."""
    updates, jobs, scans = (
        log.read() for log in (store.updates, store.jobs, store.scans)
    )
    return _overwrite_history(
        get_replayed_history_table(store),
        history.snapshot_runs(updates, jobs, scans, retention),
    )


def compact_snapshots(store: Store) -> DataFrame:
    """Write a run-length encoded copy of the stored snapshots, leaving the originals unchanged."""
    return _overwrite_history(
        get_compacted_history_table(store),
        history.snapshots_to_runs(store.snapshots.read()),
    )


def _get_history_table(store: Store, name: str, extra_col: str) -> KeyedTable:
    schema = (
        f"serial_number string, from_job bigint, to_job bigint, {extra_col} bigint, "
        "numeration string, updated_at timestamp"
    )
    return KeyedTable(
        store.spark, f"{store.root}/{name}", schema, ["serial_number", "from_job"]
    )


def _overwrite_history(table: KeyedTable, runs: DataFrame) -> DataFrame:
    # Sort by batch so that single-snapshot reads can skip most of each file via min/max statistics.
    return table.replace(runs.sortWithinPartitions("from_job"))
