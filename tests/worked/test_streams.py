from __future__ import annotations

from sortyard.queries import streams
from tests.support.frames import assert_rows
from tests.support.rows import TICK, minute, numbered, update
from tests.support.sorter import day

# Source 1 has an event gap of exactly 80 minutes, then a gap one microsecond longer.
ACTIVITY_EVENTS = [(1, minute(0)), (1, minute(80)), (1, minute(160) + TICK)]
ACTIVITY_EVENTS += [(2, minute(80)), (3, minute(80) + TICK)]


def test_channel_is_inactive_after_more_than_80_minutes(given):
    notifications = numbered(
        *((str(source), ts) for source, ts in ACTIVITY_EVENTS),
        (None, day(9)),
        ("1", None),
    )
    assert_rows(
        given(notifications=notifications + notifications[:1])(streams.stream_silence),
        [
            ("1", minute(0), minute(80), 2, True),
            ("1", minute(160) + TICK, minute(160) + TICK, 1, False),
            ("2", minute(80), minute(80), 1, True),
            ("3", minute(80) + TICK, minute(80) + TICK, 1, False),
        ],
    )


def test_depot_is_inactive_after_more_than_80_minutes(given):
    run = given(
        ingest_raw=numbered(
            *(update(1, "A", ts, depot=depot) for depot, ts in ACTIVITY_EVENTS)
        )
    )
    expected = [(1, minute(80), minute(160) + TICK), (2, minute(80), None)]
    assert_rows(run(streams.stream_depot_silence), expected)


def test_sliding_window_includes_start_and_excludes_end(given):
    scans = numbered(
        ("A", 0, minute(0)), ("A", 0, minute(15) - TICK), ("B", 0, minute(15))
    )
    counts_by_window = {-45: (2, 1), -30: (3, 2), -15: (3, 2), 0: (3, 2), 15: (1, 1)}
    expected = [
        (minute(start), 0, *counts) for start, counts in counts_by_window.items()
    ]
    assert_rows(given(scan_log=scans)(streams.stream_port_load), expected)


def test_scan_matches_updates_within_previous_24_hours_inclusive(given):
    timestamps = [day(0) - TICK, day(0), day(1) - TICK, day(1), day(1) + TICK]
    run = given(
        ingest_raw=numbered(*(update(1, "A", ts) for ts in timestamps)),
        scan_log=numbered(("a", 5, day(0.5)), ("A", 0, day(1)), ("A", 7, day(1))),
    )
    unmatched = ("A", None, None, None)
    matched = [(2, "A", 2, 0, 86_400_000), (3, "A", 2, 0, 0), (4, "A", 2, 0, 0)]
    assert_rows(
        run(streams.stream_update_scan_match),
        [(1, *unmatched), *matched, (5, *unmatched)],
    )
