"""Tests for aggregate operators: min/max, ranks, paths, heavy hitters and the Bloom filter."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from sortyard.operators import bloom, latest, ranks
from sortyard.operators.frequent import heavy_hitters
from sortyard.operators.paths import hop_counts
from tests.support.frames import assert_rows, make_df


def test_latest_and_earliest_per_key_order_by_multiple_columns(spark):
    rows = [("a", 1, 9, "x"), ("a", 2, 1, None), ("a", 2, 0, "z"), (None, 1, 1, "y")]
    df = make_df(spark, "key string, batch bigint, id bigint, value string", rows)
    latest_df = latest.latest_per_key(df, ["key"], ["batch", "id"], rows=F.count("*"))
    assert_rows(latest_df, [(*rows[1], 3), (*rows[3], 1)])
    assert_rows(
        latest.earliest_per_key(df, ["key"], ["batch", "id"]), [rows[0], rows[3]]
    )


def test_high_water_mark_and_value_range_are_none_for_empty_input(spark):
    assert latest.high_water_mark(spark.range(0), "id") is None
    assert latest.value_range(spark.range(0), "id") is None
    assert latest.value_range(spark.range(3, 6), "id") == (3, 5)


def test_median_is_exact_for_odd_and_even_counts(either_spark):
    randrange = random.Random(1).randrange
    groups = {
        size: [randrange(20) for _ in range(size)] for size in (1, 2, 3, 100, 101)
    }
    rows = [
        (key, value, n)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = make_df(either_spark, "key bigint, value bigint, id bigint", rows)
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows(ranks.exact_median(df, ["key"], "value", "id"), expected)


def test_count_finished_predecessors_matches_brute_force(either_spark):
    choice = random.Random(1).choice
    jobs = [(n, choice([None, *range(9)]), choice(range(9))) for n in range(1, 65)]
    df = make_df(either_spark, "position bigint, done bigint, asked bigint", jobs)
    expected = [
        (
            n,
            sum(
                finished_at is not None and finished_at <= cutoff
                for _, finished_at, _ in jobs[: n - 1]
            ),
        )
        for n, _, cutoff in jobs
    ]
    assert_rows(
        ranks.count_finished_predecessors(df, "position", "done", "asked", 64), expected
    )


def test_hop_counts_handles_long_paths(spark):
    size = 140
    cycle_edges = [(node, (node + 1) % size) for node in range(size)]
    edges = make_df(
        spark,
        "source bigint, target bigint",
        [*cycle_edges, cycle_edges[0], (5, 5), (500, 501)],
    )
    cycle_hops = [
        (a, b, (b - a) % size) for a in range(size) for b in range(size) if a != b
    ]
    assert_rows(hop_counts(edges, "source", "target"), [*cycle_hops, (500, 501, 1)])


def test_finds_heavy_hitters_regardless_of_partition_distribution(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, "")
        .when(row_id < 1011, "bunched")
        .when((row_id % 100 == 1) & (row_id > 1011), "just too rare")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(100_000, numPartitions=20).select(value.alias("value"))
    assert_rows(heavy_hitters(df, "value", one_in=100), [("", 1000), ("bunched", 1000)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000).withColumn("value", F.col("id").cast("string"))
    is_member = F.col("id") < 20_000
    bloom_filter = bloom.build_filter(df.filter(is_member), "value")
    probed = bloom.probe_filter(df, "value", bloom_filter, "passes")
    positive_counts = dict(
        probed.groupBy(is_member).agg(F.count_if("passes")).collect()
    )
    assert positive_counts[True] == 20_000
    assert positive_counts[False] < 200
