from __future__ import annotations

from datetime import timedelta

from sortyard.functions.times import MICROSECOND
from sortyard.jobs import archiving, merging
from sortyard.plans.history import snapshot_from_runs
from sortyard.rules import Retention
from tests.support.frames import assert_rows, collect_rows
from tests.support.sorter import day

SNAPSHOT_COLUMNS = ("serial_number", "numeration", "updated_at")


def barcodes(snapshot) -> list[str]:
    return sorted(row.serial_number for row in snapshot.collect())


def test_merge_keeps_latest_update_by_batch_then_event_time_then_row_order(sorter):
    sorter.land(sorter.queue(day(5)), ("A", "101", day(5)), ("B", "101", day(5)))
    sorter.land(
        sorter.queue(day(6)),
        ("A", "202", day(2)),
        ("A", "303", day(2)),
        ("A", "404", day(1)),
    )
    snapshot = merging.merge_batches(sorter.store, day(6))
    assert_rows(
        snapshot, [("A", "303", day(2)), ("B", "101", day(5))], *SNAPSHOT_COLUMNS
    )


def test_eviction_rules_use_inclusive_bounds_and_exempt_current_batch(sorter):
    now = day(30)
    sorter.land(
        sorter.queue(day(29)),
        ("21 days old", "101", day(9)),
        ("older", "101", day(9) - MICROSECOND),
        *(
            (barcode, "101", day(29))
            for barcode in ("scanned 7 days ago", "earlier", "now", "later")
        ),
    )
    sorter.land(sorter.queue(now), ("new but old and scanned", "101", day(0)))
    sorter.scan(
        ("scanned 7 days ago", day(23)),
        ("earlier", day(23) - MICROSECOND),
        ("now", now),
        ("later", now + MICROSECOND),
        ("new but old and scanned", day(29)),
    )
    snapshot = merging.merge_batches(sorter.store, now)
    assert barcodes(snapshot) == [
        "21 days old",
        "earlier",
        "later",
        "new but old and scanned",
    ]


def test_parcel_reappears_after_scan_expires_and_history_tables_match_snapshots(sorter):
    store = sorter.store
    retention = Retention(timedelta(days=2), timedelta(days=6))
    sorter.scan(("A", day(1)))
    sorter.land(sorter.queue(day(0)), ("A", "101", day(0)))
    for day_offset in (2, 4, 7):
        sorter.land(sorter.queue(day(day_offset)), ("B", "101", day(day_offset)))

    snapshots = [merging.merge_next_batch(store, day(7), retention) for _ in range(5)]
    assert list(map(barcodes, snapshots)) == [["A"], ["B"], ["A", "B"], ["B"], []]

    archiving.replay_history(store, retention)
    archiving.compact_snapshots(store)
    for job_ref, snapshot in enumerate(snapshots[:4], start=1):
        expected = collect_rows(snapshot, *SNAPSHOT_COLUMNS)
        assert (
            collect_rows(store.snapshots.version(job_ref), *SNAPSHOT_COLUMNS)
            == expected
        )
        for history in (
            archiving.get_replayed_history_table(store),
            archiving.get_compacted_history_table(store),
        ):
            assert (
                collect_rows(
                    snapshot_from_runs(history.read(), job_ref), *SNAPSHOT_COLUMNS
                )
                == expected
            )


def test_expired_event_in_later_batch_evicts_parcel(sorter):
    changes = [("long gone", day(0)), ("A", day(40)), ("A", day(0)), ("B", day(40))]
    for barcode, updated_at in changes:
        sorter.land(sorter.queue(day(40)), (barcode, "101", updated_at))
        snapshot = merging.merge_batches(sorter.store, day(40))
    assert barcodes(snapshot) == ["B"]


def test_late_arriving_batch_corrects_latest_snapshot(sorter):
    late_job = sorter.queue(day(1))
    newer_job = sorter.queue(day(2))
    sorter.land(newer_job, ("A", "202", day(0)))
    merging.merge_batches(sorter.store, day(2))
    sorter.land(late_job, ("A", "101", day(1)), ("B", "101", day(1)))
    merging.merge_batches(sorter.store, day(3))

    snapshot = merging.get_latest_snapshot(sorter.store)
    assert snapshot.job_ref == newer_job
    assert_rows(
        snapshot.rows, [("A", "202", day(0)), ("B", "101", day(1))], *SNAPSHOT_COLUMNS
    )
