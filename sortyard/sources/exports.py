"""JSON import and export for external systems. Writers fail if the output folder already exists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.times import format_iso, parse_iso
from sortyard.rules import FEED_ZONE
from sortyard.schemas import FEED_FIELDS
from sortyard.sources.responses import UPDATE_COLUMNS

# Spark's default format would truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_FEED_CHANGE_SCHEMA = (
    "recordId bigint, serialNumber string, logisticsPointId bigint, logisticsPointName string, "
    "updatedAt string"
)

_ROUTES_PER_OBJECT = 10_000


def write_rows(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` losslessly as JSON Lines."""
    rows.write.options(**_LOSSLESS_JSON_OPTIONS, ignoreNullFields="false").json(folder)


def read_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of ``write_rows``, failing on malformed lines."""
    return spark.read.json(folder, schema, mode="FAILFAST")


def write_feed_changes(
    records: DataFrame, folder: str, time_zone: str = FEED_ZONE
) -> None:
    """Write timestamped feed records using the feed's field names and local time format."""
    formatted = records.withColumn("updated_at", format_iso("updated_at", time_zone))
    write_rows(
        formatted.select("record_id", *UPDATE_COLUMNS).toDF("recordId", *FEED_FIELDS),
        folder,
    )


def read_feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_feed_changes`` as feed records with parsed timestamps."""
    changes = read_rows(spark, folder, _FEED_CHANGE_SCHEMA).toDF(
        "record_id", *UPDATE_COLUMNS
    )
    return changes.withColumn("updated_at", parse_iso(F.col("updated_at")))


def write_route_objects(
    routes: DataFrame, folder: str, routes_per_object: int = _ROUTES_PER_OBJECT
) -> None:
    """Write routes as JSON objects mapping barcode to port, one object per line.

    Barcodes are unique and bucketed by hash, so each object has about ``routes_per_object``
    entries regardless of the total number of routes.
    """
    num_buckets = max(1, math.ceil(routes.count() / routes_per_object))
    entries = F.sort_array(F.collect_list(F.struct("serial_number", "port")))
    (
        routes.groupBy(F.pmod(F.xxhash64("serial_number"), F.lit(num_buckets)))
        .agg(F.to_json(F.map_from_entries(entries)).alias("value"))
        .select("value")
        .write.text(folder)
    )


def read_route_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_route_objects`` as ``serial_number`` and ``port`` columns."""
    route_map = F.from_json("value", "map<string, int>", {"mode": "FAILFAST"})
    return spark.read.text(folder).select(
        F.explode(route_map).alias("serial_number", "port")
    )


def read_route_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a route map file into a single row with an unvalidated ``payload`` column."""
    payload_df = spark.read.text(path, wholetext=True).toDF("payload")
    if payload_df.count() != 1:
        raise ValueError(f"a route map must be one file that is not empty: {path}")
    return payload_df
