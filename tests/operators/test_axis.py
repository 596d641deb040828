from __future__ import annotations

from bisect import bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sortyard.operators.axis import build_axis
from tests.support.frames import assert_rows, make_df, parse_utc

POINTS = {
    "none": [],
    "repeated": [-5, 0, 0, 0, 7, 8],
    "just-exact-as-doubles": [2**53 - 2, 2**53 - 1],
    "beyond-doubles": [2**60, 2**60 + 1, 2**60 + 3],
}


@pytest.mark.parametrize("points", POINTS.values(), ids=POINTS)
def test_locate_finds_last_point_at_or_before_value(either_spark, points):
    values = {point + offset for point in points for offset in (-1, 0, 1)} | {
        -(2**63),
        2**63 - 1,
    }
    points_df = make_df(either_spark, "point bigint", zip([None, *reversed(points)]))
    axis = build_axis(points_df, "point", distinct=False)
    values_df = make_df(either_spark, "value bigint", zip([None, *values]))
    actual = axis.point_at(
        axis.locate(values_df, position=F.col("value")), point=F.col("position")
    )

    positions = {value: bisect_right(points, value) for value in values} | {None: 0}
    assert axis.size == len(points)
    assert_rows(
        actual,
        [
            (value, position, [None, *points][position])
            for value, position in positions.items()
        ],
    )


def test_weighted_axis_returns_cumulative_weights(either_spark):
    weighted_points = [
        (1, 2),
        (1, 3),
        (4, -5),
        (6, 1),
        (6, -1),
        (8, 7),
        (9, None),
        (None, 4),
    ]
    points_df = make_df(either_spark, "point bigint, step int", weighted_points)
    expected_totals = {None: 0, 0: 0, 1: 5, 3: 5, 4: 0, 6: 0, 8: 7, 2**63 - 1: 7}
    values_df = make_df(either_spark, "value bigint", zip(expected_totals))
    axis = build_axis(points_df, "point", weight="step")
    assert_rows(axis.locate(values_df, total=F.col("value")), expected_totals.items())


def test_locates_timestamps_with_microsecond_precision(either_spark):
    noon = parse_utc("2024-10-01T12:00")
    microsecond = timedelta(microseconds=1)
    axis = build_axis(
        make_df(either_spark, "at timestamp", zip([noon, noon, noon + microsecond])),
        "at",
    )
    values_df = make_df(
        either_spark,
        "asked timestamp",
        zip([noon - microsecond, noon, noon + microsecond]),
    )
    expected = [(noon - microsecond, 0), (noon, 1), (noon + microsecond, 2)]
    assert_rows(axis.locate(values_df, position=F.col("asked")), expected)
