from __future__ import annotations

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from sortyard.functions.numbers import count_at_most, floor_div, parse_integer
from sortyard.functions.text import depot_code
from tests.support.frames import assert_rows, make_df


def test_floor_division_is_exact_for_large_and_negative_values(spark):
    values = [2**62 + 1, -(2**62) - 1, -1, 0, 999]
    df = make_df(spark, "value bigint", zip(values))
    assert_rows(
        df.select(floor_div(F.col("value"), 1000)), [(v // 1000,) for v in values]
    )


def test_parse_integer_returns_null_for_malformed_or_out_of_range_input(spark):
    expected = {"7": 7, "-0": 0, "007": 7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        [None, "", "2147483648", "1.0", "1e3", " 7", "7\n", "true"]
    )
    df = make_df(spark, "text string", zip(expected))
    assert_rows(
        df.withColumn("value", parse_integer(F.col("text"), "int")), expected.items()
    )


@pytest.mark.parametrize("constants", [[], [4], [1, 3, 3, 8], list(range(0, 14, 2))])
def test_count_at_most_matches_bisect_right(spark, constants):
    result = spark.range(-1, 15).withColumn(
        "count", count_at_most(constants, F.col("id"))
    )
    assert_rows(
        result, [(value, bisect_right(constants, value)) for value in range(-1, 15)]
    )


def test_depot_code_takes_first_three_code_points_without_trimming(spark):
    expected = {"101 - North": "101", " 10 x": " 10", "Вурд": "Вур", "😀abc": "😀ab"}
    expected |= {name: name for name in ("4", "", None)}
    df = make_df(spark, "logistics_point_name string", zip(expected))
    assert_rows(df.withColumn("code", depot_code()), expected.items())
