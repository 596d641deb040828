"""Merge landed batches into the parcel state table and write snapshots.

The state table holds the latest update for every parcel. A snapshot is the subset that is active
after a batch. Storing them separately lets a scanned parcel be reactivated without re-reading old
snapshots.
"""

from __future__ import annotations

import logging
import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal
from sortyard.jobs.landing import ACCEPTED, EMPTY
from sortyard.operators.latest import latest_per_key, low_water_mark
from sortyard.plans import state
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.session import checkpoint
from sortyard.sources.store import Store

logger = logging.getLogger(__name__)

_SNAPSHOT_LABEL_PATTERN = re.compile(r"snapshot-(?P<job_ref>-?\d+)-(?P<version>.*)")


class Snapshot(NamedTuple):
    """The active parcels after batch ``job_ref``, with one row per parcel.

    A late-arriving batch or different settings can produce a new ``version`` for the same batch.
    """

    rows: DataFrame
    job_ref: int | None
    version: str


def get_latest_snapshot(store: Store) -> Snapshot:
    """Return the most recently written snapshot, falling back to the latest inherited one."""
    for commit in reversed(store.snapshots.own.commits()):
        if label_match := _SNAPSHOT_LABEL_PATTERN.fullmatch(commit.label):
            rows = store.snapshots.own.read([commit])
            return Snapshot(rows, int(label_match["job_ref"]), label_match["version"])
    job_ref = store.snapshots.last_inherited_job
    return Snapshot(
        state.latest_snapshot_rows(store.snapshots.version(job_ref)),
        job_ref,
        "inherited",
    )


def write_snapshot(
    store: Store, parcels: DataFrame, job_ref: int, version: str, now: datetime
) -> DataFrame:
    """Append ``parcels`` as the snapshot of batch ``job_ref``. Idempotent per ``version``."""
    rows = parcels.drop("id").withColumnRenamed("job_ref", "source_job")
    label = f"snapshot-{job_ref}-{version}"
    return store.snapshots.append(
        rows.withColumn("job_ref", F.lit(job_ref)), label, now
    )


def get_pending_batches(store: Store) -> DataFrame:
    """Return the fetched but unmerged batches, with their raw log id ranges.

    Empty batches are included: merging one advances the state to that batch's timestamp, which
    keeps the routes fresh during periods with no updates.
    """
    updates_by_job = _read_unmerged_tail(store).groupBy("job_ref")
    id_ranges = updates_by_job.agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    outcomes = store.job_statuses()
    possibly_empty_jobs = outcomes.filter(F.col("status").isin(EMPTY, ACCEPTED))
    empty_batches = possibly_empty_jobs.select("job_ref", F.lit(0).alias("last_id"))
    batches = id_ranges.unionByName(empty_batches.distinct(), allowMissingColumns=True)
    merged_batches = store.merged_batches.read()
    return checkpoint(batches.join(merged_batches, ["job_ref", "last_id"], "left_anti"))


def get_last_known_state(store: Store) -> DataFrame:
    """Return the latest state of each parcel, including updates from pending batches."""
    return _get_latest_updates(
        store.state.read().unionByName(
            _build_state_changes(store, _read_unmerged_tail(store))
        )
    )


def get_active_state(
    store: Store, batch: state.Batch, retention: Retention
) -> DataFrame:
    """Return the parcels in the state table that are active after ``batch``."""
    recent_state = store.state.read(
        lambda df: state.filter_recent_batches(df, batch, retention.max_age)
    )
    return state.active_parcels(recent_state, store.scans.read(), batch, retention)


def merge_batches(
    store: Store,
    now: datetime,
    *,
    through: int | None = None,
    retention: Retention | None = DEFAULT_RETENTION,
) -> DataFrame:
    """Merge pending batches, optionally up to job ``through`` inclusive; return the new snapshot.

    Runs in a single pass, with the same state and snapshot as merging sequentially, oldest first.
    The state is written first, then the snapshot, and the batches are marked as merged last, so
    the next run can finish an interrupted one. A late-arriving batch corrects the state and
    regenerates the newer batch's snapshot. If ``retention`` is None, the snapshot includes every
    known parcel.
    """
    return _merge_pending_batches(
        store, get_pending_batches(store), through, now, retention
    )


def merge_next_batch(
    store: Store, now: datetime, retention: Retention | None = DEFAULT_RETENTION
) -> DataFrame:
    """Merge only the oldest pending batch, and return its snapshot."""
    pending_batches = get_pending_batches(store)
    return _merge_pending_batches(
        store,
        pending_batches,
        low_water_mark(pending_batches, "job_ref"),
        now,
        retention,
    )


def repair_late_batches(store: Store) -> DataFrame:
    """Correct the state of parcels whose latest update is in a late-arriving batch.

    An incremental merge that uses the newest batch as its high-water mark misses these rows. If
    the store has no state yet, it is first initialised with the result of such a merge. Returns the
    corrected parcels with their ``true_state`` and the ``old_state`` it replaces. Rerunning on the
    same log writes nothing.
    """
    parcels = checkpoint(state.state_with_and_without_late_rows(store.updates.read()))
    if not store.state.commits():
        in_order_parcels = parcels.filter(F.col("old_state").isNotNull())
        store.state.upsert(in_order_parcels.select("serial_number", "old_state.*"))
    corrected_parcels = parcels.filter(
        ~F.col("true_state").eqNullSafe(F.col("old_state"))
    )
    label = f"repair-{store.updates.last_id()}"
    store.state.upsert(corrected_parcels.select("serial_number", "true_state.*"), label)
    return corrected_parcels


def _get_latest_updates(df: DataFrame) -> DataFrame:
    return latest_per_key(df, state.PARCEL, state.UPDATE_ORDER)


def _read_unmerged_tail(store: Store) -> DataFrame:
    """Read the tail of the raw log that contains all unmerged rows.

    Batches up to and including the latest inherited snapshot are treated as already merged.
    """
    last_merged_commit = store.merged_batches.greatest("settled_commit")
    updates = (
        store.updates.read()
        if last_merged_commit is None
        else store.updates.appended_after(last_merged_commit)
    )
    if (last_inherited_job := store.snapshots.last_inherited_job) is not None:
        updates = updates.filter(F.col("job_ref") > last_inherited_job)
    return updates


def _build_state_changes(store: Store, updates: DataFrame) -> DataFrame:
    """Convert ``updates`` to state rows, adding the inherited snapshot rows on the first merge."""
    state_rows = state.to_state_rows(updates)
    if store.merged_batches.commits():
        return state_rows
    return state_rows.unionByName(
        state.latest_snapshot_rows(store.snapshots.inherited())
    )


def _merge_pending_batches(
    store: Store,
    pending_batches: DataFrame,
    through: int | None,
    now: datetime,
    retention: Retention | None,
) -> DataFrame:
    job_ref, first_id, last_id = map(F.col, ("job_ref", "first_id", "last_id"))
    should_merge = F.lit(True) if through is None else job_ref <= through
    bounds = pending_batches.agg(
        F.min(F.when(should_merge, job_ref)).alias("first_job"),
        F.max(F.when(should_merge, job_ref)).alias("last_job"),
        F.min(F.when(should_merge, first_id)).alias("first_id"),
        F.max(F.when(should_merge, last_id)).alias("last_id"),
        F.bool_and(should_merge).alias("is_everything"),
    ).first()
    if bounds.last_job is None:
        return store.snapshots.own.read([])

    label = f"batch-{bounds.last_job}-row-{bounds.last_id}"
    updates = _read_unmerged_tail(store).filter(
        job_ref.between(bounds.first_job, bounds.last_job)
        & F.col("id").between(bounds.first_id, bounds.last_id)
    )
    store.state.upsert(_get_latest_updates(_build_state_changes(store, updates)), label)

    high_water_marks = (
        store.merged_batches.greatest("job_ref"),
        store.snapshots.last_inherited_job,
    )
    latest_job = max(
        job for job in (bounds.last_job, *high_water_marks) if job is not None
    )
    if retention is None:
        parcels = store.state.read()
    else:
        batch = state.Batch(
            latest_job, state.get_queue_time(store.jobs.read(), latest_job) or now
        )
        parcels = get_active_state(store, batch, retention)
    snapshot = write_snapshot(store, parcels, latest_job, label, now)

    last_merged_commit = F.lit(
        store.updates.own.last_commit() if bounds.is_everything else None
    )
    metadata_cols = {
        "settled_commit": last_merged_commit,
        "created_at": timestamp_literal(now),
    }
    store.merged_batches.append(
        pending_batches.filter(should_merge).withColumns(metadata_cols), label
    )
    logger.info(
        "Merged batches %d to %d into snapshot %d",
        bounds.first_job,
        bounds.last_job,
        latest_job,
    )
    return snapshot
