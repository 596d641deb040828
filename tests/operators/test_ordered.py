from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sortyard.limits import SLICE_ROWS
from sortyard.operators import ordered
from sortyard.operators.asof import asof_join
from tests.support.frames import assert_rows, make_df, collect_rows
from tests.support.sessions import create_session

KEYS = ["busy"] * 5 + [None] * 3 + ["", "a", "b", "c"]


@pytest.mark.parametrize("keys", [["key"], []], ids=["per-key", "whole-table"])
def test_annotate_matches_native_window_functions(either_spark, keys):
    choice = random.Random(1).choice
    df = make_df(
        either_spark,
        "key string, at bigint, id bigint, value bigint",
        [
            (choice(KEYS), choice([None, 0, 5, 5, 5, 2**62]), n, choice([None, n, -n]))
            for n in range(300)
        ],
    )
    actual = ordered.annotate(
        df,
        keys,
        ["at", "id"],
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        rest=ordered.remaining_sum("value"),
        high=ordered.running_max("value"),
        low=ordered.remaining_min("value"),
        first=ordered.first_value("id"),
        filled=ordered.key_count("value"),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy("at", "id")
    following_window = ordered_window.rowsBetween(0, Window.unboundedFollowing)
    expected = df.select(
        "*",
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
        F.row_number().over(ordered_window),
        F.zeroifnull(F.sum("value").over(ordered_window)),
        F.zeroifnull(F.sum("value").over(following_window)),
        F.max("value").over(ordered_window),
        F.min("value").over(following_window),
        F.first("id").over(ordered_window),
        F.count("value").over(partition_window),
    )
    assert collect_rows(actual) == collect_rows(expected)


def test_skewed_key_with_tied_timestamps_is_sliced_evenly(spark):
    num_rows = 60_000
    is_hot_key = F.col("id") % 3 == 0
    df = (
        create_session(spark, {SLICE_ROWS.setting: 1000})
        .range(num_rows)
        .withColumns(
            {"key": F.when(is_hot_key, -1).otherwise(F.col("id") % 500), "at": F.lit(0)}
        )
    )
    slices = ordered.SlicedWindow(df, ["key"], ["at", "id"]).with_slices(df)
    max_slice_size = (
        slices.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < num_rows / 15


@pytest.mark.parametrize("forward", [False, True], ids=["backward", "forward"])
def test_asof_join_finds_nearest_event_including_exact_matches(either_spark, forward):
    choice = random.Random(2).choice
    query_rows = [(choice(KEYS), choice(range(12))) for _ in range(200)]
    event_rows = [(choice(KEYS[:-1]), choice(range(2, 10))) for _ in range(60)]

    def find_nearest_event_time(key, query_time):
        times = [time for event_key, time in event_rows if event_key == key]
        if forward:
            return min((time for time in times if time >= query_time), default=None)
        return max((time for time in times if time <= query_time), default=None)

    joined = asof_join(
        make_df(either_spark, "key string, at bigint", query_rows),
        make_df(either_spark, "key string, time bigint", event_rows),
        ["key"],
        F.col("at"),
        F.col("time"),
        forward=forward,
        nearest=(ordered.remaining_min if forward else ordered.running_max)("time"),
    )
    assert_rows(
        joined, [(key, ts, find_nearest_event_time(key, ts)) for key, ts in query_rows]
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per-key", "whole-table"])
@pytest.mark.parametrize("forward", [False, True], ids=["backward", "forward"])
def test_asof_join_propagates_sparse_inline_events_across_slices(
    tight_spark, keys, forward
):
    query_rows = [
        (key, ts, None)
        for key in ("busy", "eventless", None)
        for ts in [None, *range(150)]
    ]
    event_rows = [
        ("busy", 40, 1),
        ("busy", 40, 1),
        ("busy", 110, 2),
        (None, 70, 3),
        ("rare", 5, 4),
    ]
    combined_df = make_df(
        tight_spark, "key string, at bigint, value bigint", query_rows + event_rows
    )
    is_event = F.col("value").isNotNull()
    ts = F.col("at")
    columns = {
        "passed": ordered.running_sum("value"),
        "ahead": ordered.remaining_min("value"),
    }
    queries_df = combined_df.filter(~is_event).drop("value")
    events_df = combined_df.filter(is_event).withColumnRenamed("at", "time")
    expected = asof_join(
        queries_df, events_df, keys, ts, F.col("time"), forward=forward, **columns
    )
    actual = asof_join(combined_df, is_event, keys, ts, ts, forward=forward, **columns)
    assert collect_rows(actual.drop("value")) == collect_rows(expected)
