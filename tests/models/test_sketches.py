"""Tests that compare sketch-based estimates with exact values."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sortyard.functions.times import DAY, timestamp_literal
from sortyard.jobs.serving import export_barcode_filter
from sortyard.plans import sketches
from sortyard.queries import estimates
from sortyard.sources.tables import read_table
from tests.support.frames import collect_records
from tests.support.sorter import day


@pytest.fixture(params=["odd", "example"])
def data_dir(request, odd_dir, example_data) -> str:
    return odd_dir if request.param == "odd" else str(example_data / "sf0.01")


def test_distinct_parcel_counts_are_within_five_percent(spark, data_dir):
    barcodes = defaultdict(list)
    for row in collect_records(read_table(spark, data_dir, "ingest_raw")):
        barcodes[row.logistics_point_id, row.updated_at.date()].append(
            row.serial_number
        )

    actual = collect_records(estimates.approx_depot_parcels(spark, data_dir))
    assert sorted(
        (row.logistics_point_id, row.update_date) for row in actual
    ) == sorted(barcodes)
    for row in actual:
        dates = (row.update_date - days_ago * DAY for days_ago in range(21))
        daily_barcodes = [
            barcodes.get((row.logistics_point_id, date), []) for date in dates
        ]
        assert row.update_count == len(daily_barcodes[0])
        assert row.parcels_day == pytest.approx(len(set(daily_barcodes[0])), rel=0.05)
        assert row.parcels_21d == pytest.approx(
            len(set().union(*daily_barcodes)), rel=0.05
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    updates = spark.range(600_000).select(
        F.lit(1).alias("logistics_point_id"),
        (F.col("id") % 400_000).cast("string").alias("serial_number"),
        F.when(F.col("id") < 300_000, timestamp_literal(day(0)))
        .otherwise(timestamp_literal(day(20)))
        .alias("updated_at"),
    )
    latest_row = (
        sketches.distinct_parcels_by_depot(updates)
        .orderBy(F.desc("update_date"))
        .first()
    )
    assert (latest_row.parcels_day, latest_row.parcels_21d) == pytest.approx(
        (300_000, 400_000), rel=0.03
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags = defaultdict(list)
    for row in collect_records(read_table(spark, data_dir, "ingest_raw")):
        lags[row.created_at.date()].append(
            (row.created_at - row.updated_at).total_seconds()
        )

    actual = collect_records(estimates.approx_ingest_lag(spark, data_dir))
    assert sorted(row.landed_date for row in actual) == sorted(lags)
    for row in actual:
        sorted_lags = sorted(lags[row.landed_date])
        size = row.update_count
        assert (size, row.max_seconds) == (len(sorted_lags), sorted_lags[-1])
        percentiles = {
            0.5: row.p50_seconds,
            0.9: row.p90_seconds,
            0.99: row.p99_seconds,
        }
        for quantile, estimate in percentiles.items():
            min_rank = max(math.floor((quantile - 0.005) * size), 1)
            max_rank = min(math.ceil((quantile + 0.005) * size) + 1, size)
            assert sorted_lags[min_rank - 1] <= estimate <= sorted_lags[max_rank - 1]


def test_routable_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    routable = {
        r.serial_number
        for r in collect_records(read_table(spark, data_dir, "derived_cache"))
    }
    requests_by_barcode = defaultdict(set)
    for row in collect_records(
        read_table(spark, data_dir, "lookup_requests").dropna(subset="barcode")
    ):
        requests_by_barcode[row.barcode].add(row.request_id)

    actual = collect_records(estimates.approx_routable_filter(spark, data_dir))
    expected_counts = sorted(
        (barcode, len(requests)) for barcode, requests in requests_by_barcode.items()
    )
    assert sorted((row.barcode, row.request_count) for row in actual) == expected_counts
    assert all(row.maybe_routable for row in actual if row.barcode in routable)
    unroutable_results = [
        row.maybe_routable for row in actual if row.barcode not in routable
    ]
    assert sum(unroutable_results) <= 0.02 * len(unroutable_results)


@pytest.mark.parametrize("size", [0, 50_000])
def test_exported_filter_uses_about_two_bytes_per_barcode(spark, tmp_path, size):
    routes = spark.range(size).select(F.col("id").cast("string").alias("serial_number"))
    export_barcode_filter(routes, f"{tmp_path}/filter")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("filter/*"))
        <= 2.5 * size + 2048
    )
