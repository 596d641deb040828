from __future__ import annotations

from sortyard.queries import reports
from tests.support.frames import assert_rows
from tests.support.rows import TICK, batch, minute, numbered, update
from tests.support.sorter import day


def test_late_overwrite_requires_strictly_older_event_time(given):
    run = given(
        ingest_raw=numbered(
            update(1, "A", day(5)),
            update(2, "A", day(5)),
            update(4, "A", day(1), "101"),
            update(4, "A", day(1), "202"),
            update(6, "A", day(1) - TICK, "202 East"),
        )
    )
    expected = [
        ("A", 4, day(1), 2, day(5), True),
        ("A", 6, day(1) - TICK, 4, day(1), False),
    ]
    assert_rows(run(reports.late_overwrites), expected)


def test_duplicates_must_match_on_all_four_fields(given):
    ts = day(0)
    distinct_updates = (
        update(1, "A", ts, depot=2),
        update(1, "A", ts, "101 "),
        update(1, "A", ts + TICK),
    )
    run = given(
        ingest_raw=numbered(
            *distinct_updates, *(update(job_ref, "A", ts) for job_ref in (5, 2, 5))
        )
    )
    assert_rows(run(reports.duplicate_updates), [(4, "A", ts, 3, 2, 2, 5)])


def test_expired_unscanned_and_resurfaced_parcels_at_21_and_7_day_boundaries(given):
    expired_times = dict.fromkeys(["ghost", "scanned later", "sorted"], day(0) - TICK)
    update_times = expired_times | dict.fromkeys(["waiting", "back", "hidden"], day(0))
    updates = [
        update(1, *row) for row in [*update_times.items(), ("updated since", day(2))]
    ]
    run = given(
        job_queue=numbered(batch(day(0)), batch(day(21))),
        ingest_raw=numbered(*updates, update(2, "new", day(-9))),
        scan_log=numbered(
            ("scanned later", 0, day(21) + TICK),
            ("sorted", 0, day(1)),
            ("back", 0, day(14) - TICK),
            ("hidden", 0, day(14)),
            ("updated since", 0, day(2) - TICK),
        ),
    )
    expected_unscanned = [
        (barcode, 1, 1, day(0) - TICK, 21) for barcode in ("ghost", "scanned later")
    ]
    assert_rows(run(reports.ghost_parcels), expected_unscanned)
    expected_resurfaced = ("back", day(0), day(14) - TICK, day(21) - TICK, day(21))
    assert_rows(run(reports.resurfaced_parcels), [expected_resurfaced])


def test_depot_history_and_moves_are_ordered_by_event_time_then_insertion(given):
    visits = [("A", 0, 1), ("A", 1, 1), ("A", 3, 2), ("A", 3, 1), ("A", 12, 2)]
    visits += [("B", 5, 2), ("B", 4, 1)]
    run = given(
        ingest_raw=numbered(
            *(
                update(1, barcode, minute(offset), depot=depot)
                for barcode, offset, depot in visits
            )
        )
    )
    assert_rows(
        run(reports.parcel_depot_history),
        [
            ("A", 1, 1, minute(0), minute(3), 2),
            ("A", 2, 2, minute(3), minute(3), 1),
            ("A", 3, 1, minute(3), minute(12), 1),
            ("A", 4, 2, minute(12), None, 1),
            ("B", 1, 1, minute(4), minute(5), 1),
            ("B", 2, 2, minute(5), None, 1),
        ],
    )
    assert_rows(
        run(reports.depot_moves), [(1, 2, 3, 2, 240.0, 120.0), (2, 1, 1, 1, 0.0, 0.0)]
    )


def test_depot_directory_reports_renames_and_shared_codes(given):
    depot_events = [
        (1, "101 Old", 0),
        (1, "101 Tied", 2),
        (1, "101 New", 2),
        (1, "", 1),
        (2, "101", 1),
    ]
    updates = (
        update(1, "A", day(offset), name, depot) for depot, name, offset in depot_events
    )
    run = given(ingest_raw=numbered(*updates))
    assert_rows(
        run(reports.depot_directory),
        [
            (1, "101", 3, 3, day(0), day(2), "101 New", 2),
            (1, "", 1, 1, day(1), day(1), "", 1),
            (2, "101", 1, 1, day(1), day(1), "101", 2),
        ],
    )


def test_gap_of_exactly_15_minutes_does_not_split_scan_session(given):
    scans = [(3, minute(0)), (3, minute(15)), (0, minute(15)), (3, minute(30) + TICK)]
    run = given(
        scan_log=numbered(*(("A", *scan) for scan in scans), ("a", 3, minute(31)))
    )
    assert_rows(
        run(reports.scan_recirculation), [("A", minute(0), minute(15), 3, 2, 0)]
    )


def test_peak_hour_tie_resolves_to_earliest_hour(given):
    scans = [
        ("A", 0, day(1) - TICK),
        ("A", 0, day(0, 5)),
        ("B", 0, day(0, 9)),
        ("A", 2, day(0)),
    ]
    first_date = day(0).date()
    second_date = day(1).date()
    assert_rows(
        given(scan_log=numbered(*scans, ("A", 0, day(1))))(reports.port_throughput),
        [
            (first_date, 0, 3, 2, 5, 1, 0.75),
            (first_date, 2, 1, 1, 0, 1, 0.25),
            (second_date, 0, 1, 1, 0, 1, 1.0),
        ],
    )
