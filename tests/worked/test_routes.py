from __future__ import annotations

import pytest

from sortyard.queries import routing
from tests.support.frames import assert_rows
from tests.support.rows import batch, make_map_version, numbered, update
from tests.support.sorter import day

BASE_TIME = day(0)


@pytest.fixture
def run(given):
    """Return a query runner over map 1, batch 2, map 3, batch 4 and two pending maps."""
    pending_maps = make_map_version(BASE_TIME, N=7, S=7, E=4), make_map_version(
        BASE_TIME, N="none"
    )
    return given(
        job_queue=numbered(
            make_map_version(BASE_TIME),
            batch(BASE_TIME),
            make_map_version(BASE_TIME),
            batch(BASE_TIME),
            *pending_maps,
        ),
        sort_map=numbered(
            (1, "N", 1, BASE_TIME),
            (1, "S", 2, BASE_TIME),
            (1, "E", 4, BASE_TIME),
            (3, "N", 10, BASE_TIME),
            (3, "N", 9, BASE_TIME),
            (3, "N", 0, BASE_TIME),
            (3, "E", 4, BASE_TIME),
            (3, "W", 5, BASE_TIME),
        ),
        ingest_raw=numbered(
            update(2, "A", BASE_TIME, "N"),
            update(2, "B", BASE_TIME, "S"),
            update(2, "C", day(9), "N"),
            update(4, "C", BASE_TIME, ""),
            update(4, "D", BASE_TIME, "S"),
            update(4, "F", BASE_TIME, "E"),
        ),
    )


def test_parcel_keeps_last_port_when_no_longer_matched(run):
    assert_rows(
        run(routing.route_parcels_history),
        [
            ("A", 4, 3, 0, False),
            ("B", 2, 1, 2, True),
            ("C", 3, 3, 0, True),
            ("F", 4, 3, 4, False),
        ],
    )


def test_route_map_coverage_uses_latest_map(run):
    assert_rows(
        run(routing.route_map_coverage),
        [
            ("N", 1, 3, "0,9,10", 0, "ambiguous"),
            ("S", 2, 0, None, None, "unmapped"),
            ("", 1, 0, None, None, "unmapped"),
            ("E", 1, 1, "4", 4, "ok"),
            ("W", 0, 1, "5", 5, "unused"),
        ],
    )


def test_map_change_impact_counts_previously_ingested_parcels(run):
    expected = [(3, "N", 1, 0, 2), (3, "S", 2, None, 1), (3, "W", None, 5, 0)]
    assert_rows(run(routing.map_change_impact), expected)


def test_previews_only_valid_pending_maps(run):
    columns = (
        "map_job busiest_port busiest_port_parcels routed moved gained lost".split()
    )
    assert_rows(run(routing.preview_route_maps), [(5, 7, 3, 4, 1, 2, 0)], *columns)


def test_route_lineage_and_served_port_history(given):
    run = given(
        ingest_acc=numbered(
            (2, "A", "N", BASE_TIME, BASE_TIME),
            (2, "B", "N", BASE_TIME, BASE_TIME),
            (4, "B", "S", BASE_TIME, BASE_TIME),
        ),
        sort_map=numbered(
            (1, "N", 1, BASE_TIME),
            (1, "N", 0, BASE_TIME),
            (3, "N", 0, BASE_TIME),
            (3, "N", 6, BASE_TIME),
        ),
        derived_cache=numbered(
            (1, 2, "A", 0, day(1)),
            (1, 1, "A", 1, day(1)),
            (1, 1, "A", 1, day(2)),
            (1, 2, "A", 0, day(3)),
            (2, 3, "B", 0, day(3)),
        ),
    )
    expected_lineage = [("A", 0, 2, "N", 1, "N", False), ("B", 0, 2, "N", 3, "S", True)]
    assert_rows(run(routing.route_lineage), expected_lineage)
    expected_periods = [
        ("A", 1, day(1), day(3)),
        ("A", 0, day(3), None),
        ("B", 0, day(3), None),
    ]
    assert_rows(run(routing.served_port_history), expected_periods)
