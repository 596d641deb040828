from __future__ import annotations

from sortyard.queries import state
from tests.support.frames import assert_rows
from tests.support.rows import TICK, batch, numbered, update
from tests.support.sorter import day


def test_latest_in_batch_uses_event_time_with_row_id_tiebreaker(given):
    run = given(
        ingest_raw=numbered(
            update(1, "A", day(2), "101 North"),
            update(1, "A", day(2), " Жx South", depot=2),
            update(1, "A", day(2) - TICK, "303"),
            update(2, "A", day(0), "4"),
            update(1, "a", day(0)),
        )
    )
    assert_rows(
        run(state.latest_in_batch),
        [
            (1, "A", 2, 2, " Жx", day(2), 3),
            (2, "A", 4, 1, "4", day(0), 1),
            (1, "a", 5, 1, "101", day(0), 1),
        ],
    )


def test_eviction_keeps_parcel_exactly_21_days_old_and_drops_parcel_scanned_7_days_ago(
    given,
):
    update_times = {
        "young": day(0),
        "old": day(0) - TICK,
        "scanned": day(20),
        "outside": day(20),
    }
    run = given(
        ingest_acc=numbered(
            *((1, barcode, "101", ts, day(0)) for barcode, ts in update_times.items())
        ),
        scan_log=numbered(
            ("scanned", 0, day(14)),
            ("scanned", 9, day(21)),
            ("outside", 1, day(14) - TICK),
            ("outside", 1, day(21) + TICK),
        ),
    )
    assert_rows(
        run(state.eviction_report, day(21)),
        [
            ("young", day(0), 0, None, False, True),
            ("old", day(0) - TICK, 0, None, True, False),
            ("scanned", day(20), 2, day(21), False, False),
            ("outside", day(20), 0, None, False, True),
        ],
    )


def test_parcel_is_suppressed_then_restored_then_expired(given):
    batch_times = [day(0), day(8), day(8) + TICK, day(21), day(21) + TICK]
    recurring_updates = [update(job_ref, "B", day(-99)) for job_ref in range(1, 6)]
    run = given(
        job_queue=numbered(*map(batch, batch_times)),
        ingest_raw=numbered(update(1, "A", day(0)), *recurring_updates),
        scan_log=numbered(("A", 1, day(1)), ("B", 1, day(1))),
    )
    # Columns: batch ID, parcel counts (in batch, expired, suppressed, carried over), snapshot size.
    assert_rows(
        run(state.snapshot_sizes),
        [
            (1, 2, 0, 0, 0, 2),
            (2, 1, 0, 1, 0, 1),
            (3, 1, 0, 0, 1, 2),
            (4, 1, 0, 0, 1, 2),
            (5, 1, 1, 0, 0, 1),
        ],
    )


def test_snapshot_changes_distinguish_returned_from_added(given):
    ts = day(0)
    snapshot_rows = [
        (1, "A", "101"),
        (1, "B", "101"),
        (5, "B", "999"),
        (5, "B", "101"),
        (7, "A", "101"),
    ]
    run = given(
        ingest_acc=numbered(
            *((*row, ts, ts) for row in [*snapshot_rows, (7, "B", "202")])
        )
    )
    assert_rows(
        run(state.snapshot_changes),
        [
            (1, "A", "added", None, None, "101", ts),
            (1, "B", "added", None, None, "101", ts),
            (5, "A", "removed", "101", ts, None, None),
            (7, "A", "returned", None, None, "101", ts),
            (7, "B", "changed", "101", ts, "202", ts),
        ],
    )


def test_archive_retains_rows_needed_for_routing_and_rows_they_reference(given):
    ts = day(0)
    run = given(
        job_queue=numbered(batch(ts), batch(day(7))),
        ingest_raw=numbered(
            update(2, "A", ts), update(1, "A", day(5)), update(1, "B", day(-99))
        ),
        ingest_acc=numbered(
            *((job_ref, "A", "101", ts, ts) for job_ref in (1, 1, 2, 1))
        ),
        sort_map=numbered((1, "101", 3, ts), (1, "202", 4, ts), (2, "101", 0, ts)),
        derived_cache=numbered((2, 2, "A", 4, ts), (1, 1, "A", 3, ts)),
        scan_log=numbered(("A", 3, ts - TICK), ("A", 3, ts), ("A", 3, day(99))),
    )
    required_ids = {
        "job_queue": [1, 2],
        "ingest_raw": [1, 3],
        "ingest_acc": [3, 4],
        "sort_map": [3],
        "derived_cache": [2],
        "scan_log": [2, 3],
    }
    required_rows = [
        (table, row_id, False) for table, ids in required_ids.items() for row_id in ids
    ]
    assert_rows(
        run(state.archive_store),
        [*required_rows, ("ingest_acc", 1, True), ("sort_map", 1, True)],
    )
