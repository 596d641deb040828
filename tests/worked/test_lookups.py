from __future__ import annotations

from sortyard.queries import reports, serving
from tests.support.frames import assert_rows
from tests.support.rows import TICK, minute, numbered, update
from tests.support.sorter import day

# Parcel A is ingested with code N on day 1 and code S on day 3. Maps are stored on days 2 and 4.
STORE_TABLES = {
    "ingest_raw": numbered(
        update(1, "A", day(9), "N", landed=day(1)),
        update(3, "A", day(0), "S", landed=day(3)),
    ),
    "sort_map": numbered((2, "N", 5, day(2)), (2, "N", 0, day(2)), (4, "S", 8, day(4))),
}


def test_lookup_uses_data_stored_as_of_request_time(given):
    timestamps = [day(1) - TICK, day(1), day(2), day(3), day(4), None]
    lookups = numbered(*(("A", ts) for ts in timestamps), ("a", day(9)), (None, day(9)))
    assert_rows(
        given(**STORE_TABLES, lookup_requests=lookups + lookups[:1])(
            serving.lookup_as_of
        ),
        [
            (1, "too_early", None, None),
            (2, "unmapped", "N", None),
            (3, "ok", "N", 0),
            (4, "unmapped", "S", None),
            (5, "ok", "S", 8),
            (6, "invalid", None, None),
            (7, "unknown", None, None),
            (8, "invalid", None, None),
        ],
    )


def test_scan_at_any_port_mapped_to_its_code_is_not_misrouted(given):
    scans = [
        (9, day(0)),
        (5, day(2)),
        (0, day(2)),
        (8, day(2)),
        (8, day(4) - TICK),
        (8, day(4)),
    ]
    run = given(**STORE_TABLES, scan_log=numbered(*(("A", *scan) for scan in scans)))
    assert_rows(
        run(reports.misrouted_scans), [(4, "A", "N", 8, 0), (5, "A", "S", 8, None)]
    )


def test_routes_go_stale_only_after_more_than_80_minutes(given):
    refresh_times = [minute(0), minute(80), minute(80), minute(200), None]
    run = given(
        notifications=numbered(
            *(("load_cache", ts) for ts in refresh_times), ("other", minute(150))
        ),
        lookup_requests=numbered(
            ("A", minute(-1)),
            ("A", minute(160)),
            ("A", minute(160) + TICK),
            ("A", minute(170)),
            (None, minute(200) - TICK),
            ("B", minute(200)),
        ),
    )
    expected = [(minute(160), minute(200), 3, 1), (minute(280), None, 0, 0)]
    assert_rows(run(serving.stale_periods), expected)
