"""Snapshot history, either replayed from the raw log or derived from stored snapshots.

Writing a full snapshot per batch costs O(batches * parcels). This module represents each parcel's
history as ranges of batch positions instead, so the cost scales only with updates and scans.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import MICROSECOND, shift
from sortyard.operators.axis import Axis, build_axis
from sortyard.operators.latest import latest_per_key
from sortyard.operators.ordered import (
    SlicedWindow,
    annotate,
    lead,
    lag,
    row_number,
    running_max,
    running_sum,
)
from sortyard.plans.state import PARCEL, UPDATE_ORDER, to_state_rows
from sortyard.rules import DEFAULT_RETENTION, Retention
from sortyard.session import checkpoint

# Phases of a known parcel at a given batch. Snapshots contain only in_batch and carried parcels.
PHASES = ("in_batch", "aged", "suppressed", "carried")


class BatchCalendar(NamedTuple):
    """The batches of a raw log, ordered by id.

    Attributes:
        rows: each batch's ``job_ref``, ``position`` and ``clock``.
        batches: the axis of batch ids.
        clock: the axis of batch times. A batch's time is the running maximum of the queue times,
            so it is non-decreasing and both axes have the same positions.
    """

    rows: DataFrame
    batches: Axis
    clock: Axis


def batch_calendar(updates: DataFrame, jobs: DataFrame) -> BatchCalendar:
    """Build the calendar of the batches that have rows in ``updates``."""
    queue_times = jobs.select(F.col("id").alias("job_ref"), "created_at")
    batch_times = checkpoint(
        updates.select("job_ref").distinct().join(queue_times, "job_ref")
    )
    batch_axis = build_axis(batch_times, "job_ref", distinct=False)
    rows = annotate(
        batch_times,
        [],
        ["job_ref"],
        longest=batch_axis.size,
        position=row_number(),
        clock=running_max("created_at"),
    )
    return BatchCalendar(rows, batch_axis, build_axis(rows, "clock", distinct=False))


def _build_history_segments(
    updates: DataFrame, scans: DataFrame, calendar: BatchCalendar, retention: Retention
) -> DataFrame:
    """Split each parcel's history into segments wherever an update or a scan takes effect.

    The parcel's ``state`` is constant from ``position`` to ``end``. It is within the maximum age
    through position ``young_through`` and suppressed by a scan through ``hidden_through``.
    """
    update_events = calendar.batches.locate(
        to_state_rows(updates), position=F.col("job_ref")
    ).select(*PARCEL, "position", F.struct(*UPDATE_ORDER, "numeration").alias("update"))
    scan_events = calendar.clock.locate(
        scans,
        before=shift("created_at", -MICROSECOND),
        hides_through=shift("created_at", retention.scan_window),
    ).select(*PARCEL, (F.col("before") + 1).alias("position"), "hides_through")
    events = (
        update_events.unionByName(scan_events, allowMissingColumns=True)
        .groupBy(*PARCEL, "position")
        .agg(
            F.max("update").alias("update"),
            F.max("hides_through").alias("hides_through"),
        )
        .filter(
            F.col("update").isNotNull() | (F.col("hides_through") >= F.col("position"))
        )
    )
    num_batches = calendar.batches.size
    segments = (
        annotate(
            events,
            PARCEL,
            ["position"],
            longest=num_batches,
            state=running_max("update"),
            hidden_through=running_max(F.zeroifnull("hides_through")),
            next_position=lead("position"),
        )
        .filter(F.col("state").isNotNull())
        .withColumn("end", F.coalesce(F.col("next_position") - 1, F.lit(num_batches)))
    )
    expires_at = shift("state.updated_at", retention.max_age)
    return calendar.clock.locate(segments, young_through=expires_at)


def _phase_ranges() -> dict[str, tuple[Column, Column]]:
    """Return each phase's first and last position in a segment; first > last means empty."""
    start, end = F.col("position"), F.col("end")
    unexpired_through = F.col("young_through")
    suppressed_through = F.col("hidden_through")
    carry_start = start + F.col("update").isNotNull().cast("int")
    return {
        "in_batch": (start, carry_start - 1),
        "aged": (F.greatest(carry_start, unexpired_through + 1), end),
        "suppressed": (
            carry_start,
            F.least(end, unexpired_through, suppressed_through),
        ),
        "carried": (
            F.greatest(carry_start, suppressed_through + 1),
            F.least(end, unexpired_through),
        ),
    }


def snapshot_runs(
    updates: DataFrame,
    jobs: DataFrame,
    scans: DataFrame,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Replay all snapshots as one row per update and contiguous run of batches containing it."""
    calendar = batch_calendar(updates, jobs)
    ranges = _phase_ranges()
    (batch_from, batch_to), (carried_from, carried_to) = (
        ranges["in_batch"],
        ranges["carried"],
    )
    # Each segment starts with a new update or a gap caused by a scan, so runs never span segments.
    is_contiguous = carried_from == batch_to + 1
    first_run = (
        batch_from,
        F.when(is_contiguous, F.greatest(batch_to, carried_to)).otherwise(batch_to),
    )
    second_run = (F.when(~is_contiguous, carried_from), carried_to)
    runs = (
        _build_history_segments(updates, scans, calendar, retention)
        .select(
            *PARCEL,
            "state",
            F.stack(F.lit(2), *first_run, *second_run).alias("first", "last"),
        )
        .filter(F.col("first") <= F.col("last"))
    )
    return calendar.batches.point_at(
        runs, from_job=F.col("first"), to_job=F.col("last")
    ).select(
        "serial_number",
        "from_job",
        "to_job",
        F.col("state.job_ref").alias("source_job"),
        "state.numeration",
        "state.updated_at",
    )


def snapshot_from_runs(runs: DataFrame, job_ref: int) -> DataFrame:
    """Select one batch's snapshot from the output of ``snapshot_runs`` or ``snapshots_to_runs``."""
    return runs.filter((F.col("from_job") <= job_ref) & (F.col("to_job") >= job_ref))


def phase_counts(
    updates: DataFrame,
    jobs: DataFrame,
    scans: DataFrame,
    retention: Retention = DEFAULT_RETENTION,
) -> DataFrame:
    """Count the parcels in each phase at every batch of a replay.

    Each range emits +1 at its start and -1 after its end, so a running sum over the calendar gives
    all counts without materializing any snapshot.
    """
    calendar = batch_calendar(updates, jobs)
    stack_args = []
    for phase, (first, last) in _phase_ranges().items():
        stack_args += [F.lit(phase), F.when(first <= last, first), F.lit(1)]
        stack_args += [F.lit(phase), F.when(first <= last, last + 1), F.lit(-1)]
    deltas = (
        _build_history_segments(updates, scans, calendar, retention)
        .select(
            F.stack(F.lit(2 * len(PHASES)), *stack_args).alias(
                "phase", "position", "change"
            )
        )
        .filter(F.col("position").isNotNull())
        .groupBy("position")
        .agg(
            *(
                F.sum(F.when(F.col("phase") == p, F.col("change"))).alias(p)
                for p in PHASES
            )
        )
    )
    counts = annotate(
        calendar.rows.join(deltas, "position", "left"),
        [],
        ["position"],
        longest=calendar.batches.size,
        **{phase: running_sum(phase) for phase in PHASES},
    )
    snapshot_size = F.col("in_batch") + F.col("carried")
    return counts.select("job_ref", *PHASES, snapshot_size.alias("snapshot_size"))


def _with_adjacent_snapshots(
    snapshots: DataFrame,
) -> tuple[DataFrame, SlicedWindow, Axis]:
    """Deduplicate by parcel and snapshot, then add the ``earlier`` row and ``next_position``."""
    version_axis = build_axis(snapshots, "job_ref")
    deduplicated = latest_per_key(
        snapshots.drop("created_at"), ["serial_number", "job_ref"], ["id"]
    )
    window = SlicedWindow(snapshots, PARCEL, ["job_ref"], longest=version_axis.size)
    with_adjacent = window.annotate(
        window.with_slices(
            version_axis.locate(deduplicated, position=F.col("job_ref"))
        ),
        earlier=lag(F.struct("position", "numeration", "updated_at")),
        next_position=lead("position"),
    )
    return with_adjacent, window, version_axis


def _is_unchanged() -> Column:
    expected_previous = F.struct(
        (F.col("position") - 1).alias("position"), "numeration", "updated_at"
    )
    return F.col("earlier").eqNullSafe(expected_previous)


def snapshots_to_change_feed(snapshots: DataFrame) -> DataFrame:
    """Convert full snapshots to a change feed of added, changed, removed and returned parcels."""
    with_adjacent, _, version_axis = _with_adjacent_snapshots(snapshots)
    position = F.col("position")
    previous = F.col("earlier")
    null_row = F.lit(None)
    current = F.struct("position", "numeration", "updated_at")
    is_contiguous = previous["position"] == position - 1
    change_type = (
        F.when(previous.isNull(), "added")
        .when(~is_contiguous, "returned")
        .when(~_is_unchanged(), "changed")
    )
    is_removed = F.col("next_job").isNotNull() & ~F.col("next_position").eqNullSafe(
        position + 1
    )
    changes = F.stack(
        F.lit(2),
        *(F.col("job_ref"), change_type, F.when(is_contiguous, previous), current),
        *(F.col("next_job"), F.when(is_removed, "removed"), current, null_row),
    )
    return (
        version_axis.point_at(with_adjacent, next_job=position + 1)
        .select("serial_number", changes.alias("job_ref", "change_type", "old", "new"))
        .filter(F.col("change_type").isNotNull())
        .select(
            "job_ref",
            "serial_number",
            "change_type",
            F.col("old.numeration").alias("old_numeration"),
            F.col("old.updated_at").alias("old_updated_at"),
            F.col("new.numeration").alias("new_numeration"),
            F.col("new.updated_at").alias("new_updated_at"),
        )
    )


def snapshots_to_runs(snapshots: DataFrame) -> DataFrame:
    """Collapse full snapshots to one row per contiguous run in which a parcel is unchanged."""
    with_adjacent, window, _ = _with_adjacent_snapshots(snapshots)
    return (
        window.annotate(
            with_adjacent,
            from_job=running_max(F.when(~_is_unchanged(), F.col("job_ref"))),
        )
        .groupBy("serial_number", "from_job", "numeration", "updated_at")
        .agg(F.max("job_ref").alias("to_job"), F.count("*").alias("snapshots"))
        .select(
            "serial_number",
            "from_job",
            "to_job",
            "snapshots",
            "numeration",
            "updated_at",
        )
    )
