from __future__ import annotations

import random
from datetime import timedelta
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortyard.functions.times import HOUR, MICROSECOND, truncate_datetime
from sortyard.operators import axis, ranges
from tests.support.frames import assert_rows, make_df, collect_records, parse_utc

RANGES_SCHEMA = "id bigint, start timestamp, end timestamp"


def at(time_of_day: str):
    return parse_utc(f"2024-10-27T{time_of_day}")


def test_split_hours_assigns_window_type_from_bounds(spark):
    bounds = [
        ("10:15", "12:30"),
        ("10:15", "10:45"),
        ("10:00", "10:30"),
        ("10:00", "11:00"),
    ]
    bounds += [("10:00", "10:00"), ("11:00", "10:00")]
    ranges_df = make_df(
        spark,
        RANGES_SCHEMA,
        [(n, at(start), at(end)) for n, (start, end) in enumerate(bounds)],
    )
    expected = [
        (0, at("10:15"), at("11:00"), "leading"),
        (0, at("11:00"), at("12:00"), "normal"),
        (0, at("12:00"), at("12:30"), "trailing"),
        (1, at("10:15"), at("10:45"), "leading"),
        (2, at("10:00"), at("10:30"), "trailing"),
        (3, at("10:00"), at("11:00"), "normal"),
    ]
    windows = ranges.split_hours(ranges_df, "start", "end")
    assert_rows(windows, expected, "id", "window_from", "window_to", "window_type")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.timedeltas(timedelta(0), HOUR), st.timedeltas(MICROSECOND, timedelta(days=100))
)
def test_split_hours_covers_range_without_crossing_hour_boundaries(
    spark, offset, duration
):
    start = at("00:00") + offset
    ranges_df = make_df(spark, RANGES_SCHEMA, [(1, start, start + duration)])
    windows = sorted(
        collect_records(ranges.split_hours(ranges_df, "start", "end")),
        key=lambda w: w.piece,
    )
    starts = [w.window_from for w in windows]
    ends = [w.window_to for w in windows]
    assert [*starts, start + duration] == [start, *ends]
    assert all(
        w.window_from < w.window_to <= truncate_datetime(w.window_from, HOUR) + HOUR
        for w in windows
    )


@pytest.fixture
def overlapping(either_spark):
    """Return points, ranges (long, duplicate, empty, reversed or null-bounded) and expected matches."""
    choice = random.Random(1).choice
    timestamps = [
        at("00:00") + n * HOUR + offset * MICROSECOND
        for n in range(6)
        for offset in (0, 1)
    ]
    point_rows = [
        (n, choice([None, timestamps[4], *timestamps[1:]])) for n in range(120)
    ]
    range_rows = [
        (n, choice([None, *timestamps]), choice([None, *timestamps])) for n in range(40)
    ]
    matches = [
        (point, time, range_id)
        for point, time in point_rows
        for range_id, start, end in range_rows
        if time and start and end and start <= time <= end
    ]
    points_df = make_df(either_spark, "point bigint, at timestamp", point_rows)
    return points_df, make_df(either_spark, RANGES_SCHEMA, range_rows), matches


def test_range_join_matches_points_with_inclusive_bounds(overlapping):
    points_df, ranges_df, matches = overlapping
    joined = ranges.range_join(points_df, ranges_df, "at", "start", "end")
    assert_rows(joined, matches, "point", "at", "id")


def test_with_range_count_counts_ranges_per_point(overlapping):
    points_df, ranges_df, matches = overlapping
    actual = ranges.with_range_count(
        points_df, ranges_df, "at", "start", "end", "ranges"
    )
    expected = [
        (point, sum(match[0] == point for match in matches)) for point in range(120)
    ]
    assert_rows(actual, expected, "point", "ranges")


def test_range_totals_aggregates_points_per_range(overlapping):
    points_df, ranges_df, matches = overlapping
    times_by_range = {
        range_id: [time for _, time, other_id in matches if other_id == range_id]
        for *_, range_id in matches
    }
    expected = [
        (range_id, len(times), min(times), max(times))
        for range_id, times in times_by_range.items()
    ]
    assert_rows(
        ranges.range_totals(points_df, ranges_df, "at", "id", "start", "end"), expected
    )


def test_with_greatest_range_returns_max_matching_range_id(overlapping):
    points_df, ranges_df, matches = overlapping
    max_range_by_point = {point: range_id for point, _, range_id in matches}
    actual = ranges.with_greatest_range(
        points_df, ranges_df, "at", "start", "end", "id"
    )
    assert_rows(actual, max_range_by_point.items(), "point", "id")


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (ranges.with_range_count, [(1, 2), (1, 2), (2, 3), (3, 1), (4, 0), (None, 0)]),
        (ranges.with_greatest_range, [(1, 7), (1, 7), (2, 8), (3, 8)]),
    ],
)
def test_points_are_asof_joined_only_once_for_large_range_tables(
    tight_spark, operator, expected
):
    times = [(1, "10:00"), (1, "10:00"), (2, "11:00"), (3, "12:00"), (4, "12:01")]
    point_rows = [
        *((point, at(time_of_day)) for point, time_of_day in times),
        (None, None),
    ]
    bounds = [(7, "10:00", "11:00"), (7, "10:00", "11:00"), (8, "11:00", "12:00")]
    points_df = make_df(tight_spark, "point bigint, at timestamp", point_rows)
    ranges_df = make_df(
        tight_spark,
        RANGES_SCHEMA,
        [(n, at(start), at(end)) for n, start, end in bounds],
    )
    with mock.patch.object(axis, "asof_join", wraps=axis.asof_join) as join_spy:
        actual = operator(points_df, ranges_df, "at", "start", "end", "id")
    assert_rows(actual, expected, "point", "id")
    assert sum("point" in call.args[0].columns for call in join_spy.call_args_list) == 1


def test_overlap_join_returns_each_pair_once(overlapping):
    _, ranges_df, _ = overlapping
    valid_ranges = [
        row for row in collect_records(ranges_df.dropna()) if row.start <= row.end
    ]
    expected = [
        (a.id, b.id)
        for a in valid_ranges
        for b in valid_ranges
        if a.start <= b.end and b.start <= a.end
    ]
    right_df = ranges_df.toDF("other", "since", "until")
    pairs = ranges.overlap_join(
        ranges_df, right_df, ("start", "end"), ("since", "until")
    )
    assert_rows(pairs, expected, "id", "other")


def test_range_join_avoids_row_explosion_with_many_overlapping_ranges(spark):
    start = at("00:00")
    range_rows = [(n, start + n * HOUR, start + (n + 4000) * HOUR) for n in range(4000)]
    point_df = make_df(spark, "at timestamp", [(start + 9.5 * HOUR,)])
    with mock.patch.object(ranges, "lookup_join", wraps=ranges.lookup_join) as join_spy:
        joined = ranges.range_join(
            point_df, make_df(spark, RANGES_SCHEMA, range_rows), "at", "start", "end"
        )
    assert join_spy.call_args.args[1].count() == joined.count() == 10
