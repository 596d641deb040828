"""Queries based on sketches and statistical models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.jobs.serving import export_barcode_filter
from sortyard.models import anomalies, ghost_risk, next_depot, port_load, waiting
from sortyard.operators.bloom import probe_filter
from sortyard.operators.frequent import heavy_hitters
from sortyard.plans import sketches
from sortyard.plans.state import get_latest_batch
from sortyard.queries.defaults import (
    FORECAST_START,
    GHOST_TRAINING_END,
    MOVE_TRAINING_END,
)
from sortyard.session import scratch_folder
from sortyard.sources.tables import read_table, read_tables


def approx_depot_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each depot's distinct parcels per day and over the trailing 21 days."""
    return sketches.distinct_parcels_by_depot(read_table(spark, data_dir, "ingest_raw"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between event time and ingestion time."""
    return sketches.ingest_lag(read_table(spark, data_dir, "ingest_raw"))


def approx_heavy_barcodes(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters in the raw log, such as placeholder and reused barcodes."""
    frequent_barcodes = heavy_hitters(
        read_table(spark, data_dir, "ingest_raw"), "serial_number", one_in
    )
    return frequent_barcodes.withColumnRenamed("count", "update_estimate")


def approx_routable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of routable barcodes and probe it with the requested barcodes."""
    route_log, requests = read_tables(
        spark, data_dir, "derived_cache", "lookup_requests"
    )
    bloom_filter = export_barcode_filter(route_log, scratch_folder(spark, "filter"))
    barcodes = (
        requests.filter(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    return probe_filter(barcodes, "barcode", bloom_filter, "maybe_routable")


def scan_waiting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of announced parcels still unscanned after each day, per depot."""
    updates, jobs, scans = read_tables(
        spark, data_dir, "ingest_raw", "job_queue", "scan_log"
    )
    return waiting.estimate_survival_curve(
        updates, scans, get_latest_batch(updates, jobs).as_of
    )


def predict_ghost_parcels(
    spark: SparkSession, data_dir: str, train_before: datetime = GHOST_TRAINING_END
) -> DataFrame:
    """Score each post-cutoff parcel's risk of never being scanned, using only its first update."""
    updates, scans = read_tables(spark, data_dir, "ingest_raw", "scan_log")
    return ghost_risk.ghost_risk(updates, scans, train_before)


def predict_next_depot(
    spark: SparkSession, data_dir: str, train_before: datetime = MOVE_TRAINING_END
) -> DataFrame:
    """Predict the parcel's next depot for each update after the training cutoff."""
    return next_depot.predict_next_depot(
        read_table(spark, data_dir, "ingest_raw"), train_before
    )


def forecast_port_load(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast hourly scan counts per port for the week beginning at ``start``."""
    return port_load.forecast(read_table(spark, data_dir, "scan_log"), start)


def depot_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages and surges against each depot's baseline volume for that hour and day."""
    return anomalies.detect_volume_anomalies(read_table(spark, data_dir, "ingest_raw"))
