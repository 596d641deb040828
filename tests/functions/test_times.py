from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sortyard.functions import times
from sortyard.rules import FEED_ZONE
from tests.support.frames import assert_rows, make_df, parse_utc
from tests.support.sessions import NON_UTC_TIME_ZONE, create_session

VALID_TIMESTAMPS = {
    "2024-10-25T17:00:00+02:00": "2024-10-25T15:00",
    "2024-10-25T15:00:00Z": "2024-10-25T15:00",
    "2024-10-25T15:00:00": "2024-10-25T15:00",
    "2024-10-25T00:10:00+05:30": "2024-10-24T18:40",
    "2024-10-25T23:00:00-03:30": "2024-10-26T02:30",
    "2024-02-29T12:00:00.5": "2024-02-29T12:00:00.500",
    "2024-12-31T23:59:59.999999999Z": "2024-12-31T23:59:59.999",
    "1969-12-31T23:59:59.0019+00:00": "1969-12-31T23:59:59.001",
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024-10-25",
    "2024-10-25 15:00:00",
    "2024-10-25T15:00",
    " 2024-10-25T15:00:00Z",
    "2024-10-25T15:00:00Z\n",
    "2024-10-25T15:00:00.Z",
    "2024-10-25T15:00:00+0200",
    "2023-02-29T12:00:00Z",
    "2024-13-01T12:00:00Z",
    "2024-10-25T24:00:00Z",
    "2024-10-25T15:00:60Z",
    "20241025T150000Z",
]


@pytest.fixture(scope="module")
def abroad(spark):
    return create_session(spark, NON_UTC_TIME_ZONE)


def test_parse_iso_is_strict_and_truncates_to_milliseconds(abroad):
    expected = {
        text: parse_utc(utc_text) for text, utc_text in VALID_TIMESTAMPS.items()
    } | dict.fromkeys(INVALID_TIMESTAMPS)
    df = make_df(abroad, "text string", zip(expected))
    assert_rows(df.withColumn("at", times.parse_iso(F.col("text"))), expected.items())


def test_format_iso_uses_correct_offset_during_dst_overlap(abroad):
    expected = {
        parse_utc("2024-10-27T00:30"): "2024-10-27T02:30:00.000+02:00",
        parse_utc("2024-10-27T01:30"): "2024-10-27T02:30:00.000+01:00",
        None: None,
    }
    df = make_df(abroad, "at timestamp", zip(expected))
    assert_rows(
        df.withColumn("text", times.format_iso("at", FEED_ZONE)), expected.items()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1)), min_size=40))
def test_format_iso_and_parse_iso_round_trip(abroad, timestamps):
    expected = [(times.truncate_datetime(ts, times.MILLISECOND),) for ts in timestamps]
    df = make_df(
        abroad, "at timestamp", [(ts.replace(tzinfo=UTC),) for ts in timestamps]
    )
    assert_rows(df.select(times.parse_iso(times.format_iso("at", FEED_ZONE))), expected)


def test_hour_and_day_calculations_ignore_session_time_zone(abroad):
    ts = parse_utc("2024-11-04T01:20:30")
    result = make_df(abroad, "at timestamp", [(ts,)]).select(
        times.floor_timestamp("at", times.HOUR),
        times.days_before("at", F.lit(2)),
        times.utc_date("at"),
    )
    assert_rows(
        result, [(parse_utc("2024-11-04T01:00"), ts - timedelta(hours=48), ts.date())]
    )


def test_pre_epoch_timestamps_are_floored(spark):
    df = make_df(spark, "at timestamp", [(parse_utc("1969-12-31T23:59:59"),)])
    result = df.select(
        times.floor_timestamp("at", times.HOUR),
        times.time_bucket_index("at", times.HOUR),
    )
    assert_rows(result, [(parse_utc("1969-12-31T23:00"), -1)])


def test_days_before_returns_null_when_out_of_range(spark):
    out_of_range = times.days_before(
        times.timestamp_literal(parse_utc("2024-01-01")), F.lit(2**31 - 1)
    )
    assert_rows(spark.range(1).select(out_of_range), [(None,)])


def test_naive_datetime_is_treated_as_utc():
    aware_dt = datetime(2024, 1, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    assert times.epoch_micros(datetime(2024, 1, 1, 12)) == times.epoch_micros(aware_dt)
