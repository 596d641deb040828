from __future__ import annotations

import json

from pyspark.sql import functions as F

from sortyard.functions.payloads import is_json_array, parse_json_objects
from tests.support.frames import assert_rows, make_df

VALID_JSON_ARRAYS = ["[]", " [ ]\n", "[1, null]", '[{"a": "]"}]', "[[], {}]"]

# Synthetic malformed or non-array payloads.
INVALID_JSON_ARRAYS = [
    None,
    "",
    "null",
    "7",
    "{}",
    '"[]"',
    "[",
    "[1,]",
    "[1] x",
    "[],[]",
    "[]]",
    "['a']",
]


def test_is_json_array_accepts_only_a_single_well_formed_array(spark):
    expected = dict.fromkeys(VALID_JSON_ARRAYS, True) | dict.fromkeys(
        INVALID_JSON_ARRAYS, False
    )
    df = make_df(spark, "body string", zip(expected))
    assert_rows(
        df.withColumn("is_array", is_json_array(F.col("body"))), expected.items()
    )


def members(spark, elements: list):
    df = make_df(spark, "body string", [(json.dumps(elements),)])
    return df.select(F.posexplode(parse_json_objects(F.col("body"), ["a"])["a"]))


def test_object_fields_are_parsed_as_strings(spark):
    elements = [
        {"a": 'Ж"\n'},
        {"a": 2**70},
        {"a": [True]},
        {"a": None},
        {"A": 1},
        {"a": ""},
    ]
    expected = ['Ж"\n', str(2**70), "[true]", None, None, ""]
    assert_rows(members(spark, elements), enumerate(expected))


def test_non_object_elements_keep_their_position_with_null_fields(spark):
    elements = [5, {"a": "x"}, None, '{"a": "quoted"}', [{"a": "nested"}], {"a": "y"}]
    assert_rows(members(spark, elements), enumerate([None, "x", None, None, None, "y"]))
