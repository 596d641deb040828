"""Resolve barcode lookups, refusing them while the routes are stale."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.text import depot_code
from sortyard.functions.times import MILLISECOND, shift, whole_units_between
from sortyard.operators.asof import asof_join
from sortyard.operators.axis import Axis, build_axis
from sortyard.operators.joins import lookup_join, prefilter_by_keys, salted_join
from sortyard.operators.latest import latest_per_key
from sortyard.operators.ordered import (
    annotate,
    lead,
    key_count,
    remaining_min,
    running_max,
)
from sortyard.plans.state import PARCEL, UPDATE_ORDER
from sortyard.rules import ROUTE_TTL
from sortyard.schemas import REFRESH_CHANNEL
from sortyard.session import checkpoint


def announced_refreshes(notifications: DataFrame) -> DataFrame:
    """Return the ``refreshed_at`` time of every route refresh notification."""
    refreshes = notifications.filter(F.col("channel") == REFRESH_CHANNEL)
    return refreshes.select(F.col("received_at").alias("refreshed_at"))


def is_stale(last_refresh: Column, as_of: Column, ttl: timedelta = ROUTE_TTL) -> Column:
    """Return whether routes are stale at ``as_of``: never refreshed, or strictly past the TTL."""
    return F.coalesce(as_of > shift(last_refresh, ttl), F.lit(True))


def _with_last_refresh(
    requests: DataFrame, refresh_axis: Axis, ttl: timedelta
) -> DataFrame:
    requested_at = F.col("requested_at")
    with_position = refresh_axis.locate(requests, position=requested_at)
    return (
        refresh_axis.point_at(with_position, last_refresh=F.col("position"))
        .withColumn("is_stale", is_stale(F.col("last_refresh"), requested_at, ttl))
        .drop("position")
    )


def with_freshness(
    requests: DataFrame, refreshes: DataFrame, ttl: timedelta = ROUTE_TTL
) -> DataFrame:
    """Add ``last_refresh``, ``is_stale``, ``expires_at`` and ``remaining_ms`` to each request."""
    expires_at = shift("last_refresh", ttl)
    remaining_ms = whole_units_between("requested_at", expires_at, MILLISECOND)
    return _with_last_refresh(
        requests, build_axis(refreshes, "refreshed_at"), ttl
    ).withColumns(
        {"expires_at": expires_at, "remaining_ms": F.greatest(remaining_ms, F.lit(0))}
    )


def refusal_periods(
    requests: DataFrame, refreshes: DataFrame, ttl: timedelta = ROUTE_TTL
) -> DataFrame:
    """Return each period from a TTL expiry to the next refresh, with its refused lookup counts."""
    refresh_axis = build_axis(refreshes, "refreshed_at")
    refresh_times = (
        refreshes.select(F.col("refreshed_at").alias("last_refresh"))
        .dropna()
        .distinct()
    )
    stale_periods = annotate(
        refresh_times,
        [],
        ["last_refresh"],
        longest=refresh_axis.size,
        fresh_again=lead("last_refresh"),
    ).filter(is_stale(F.col("last_refresh"), F.col("fresh_again"), ttl))
    refusal_counts = (
        _with_last_refresh(requests, refresh_axis, ttl)
        .filter("is_stale")
        .distinct()
        .groupBy("last_refresh")
        .agg(
            F.count("*").alias("refused"), F.count_distinct("barcode").alias("barcodes")
        )
    )
    return stale_periods.join(refusal_counts, "last_refresh", "left").select(
        shift("last_refresh", ttl).alias("stale_after"),
        "fresh_again",
        F.zeroifnull("refused").alias("refused"),
        F.zeroifnull("barcodes").alias("barcodes"),
    )


def answer(
    requests: DataFrame, routes: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Resolve each request to a ``status`` and, for a hit, its ``port``.

    Requests must be distinct and include ``is_stale``. Port 0 is a valid hit. ``like`` is passed
    to ``salted_join``, which salts skewed barcodes such as a scanner's no-read marker.
    """
    ports = routes.select(F.col("serial_number").alias("barcode"), "port")
    ports = prefilter_by_keys(ports, requests if like is None else like, ["barcode"])
    return to_answer_rows(salted_join(requests, ports, ["barcode"], "left", like=like))


def to_answer_rows(requests: DataFrame) -> DataFrame:
    """Project requests with ``is_stale`` and a nullable route ``port`` to the answer schema."""
    stale, port = F.col("is_stale"), F.col("port")
    return requests.select(
        "request_id",
        "barcode",
        "requested_at",
        F.when(stale, "stale")
        .when(port.isNull(), "not_found")
        .otherwise("ok")
        .alias("status"),
        F.when(~stale, port).alias("port"),
    )


def _landings(updates: DataFrame) -> DataFrame:
    update = F.struct(*UPDATE_ORDER, depot_code().alias("numeration"))
    return updates.select(
        *PARCEL, F.col("created_at").alias("landed_at"), update.alias("update")
    )


def _with_inputs_as_of(
    df: DataFrame, update_events: DataFrame, maps: DataFrame
) -> DataFrame:
    """Add the parcel's depot code and the map version as of each row's timestamp ``at``."""
    enriched = asof_join(
        df,
        update_events,
        PARCEL,
        F.col("at"),
        F.col("landed_at"),
        seen=running_max("update"),
        updates_ever=key_count("landed_at"),
    )
    # reached_at is when this or any newer version was first stored, which keeps both axes aligned.
    version_axis = build_axis(maps, "job_ref")
    version_times = annotate(
        maps.groupBy("job_ref").agg(F.min("created_at").alias("stored_at")),
        [],
        ["job_ref"],
        longest=version_axis.size,
        reached_at=remaining_min("stored_at"),
    )
    enriched = build_axis(version_times, "reached_at", distinct=False).locate(
        enriched, version=F.col("at")
    )
    return version_axis.point_at(enriched, map_job=F.col("version")).select(
        *df.columns, "seen.numeration", "updates_ever", "map_job"
    )


def _with_port_as_of(df: DataFrame, maps: DataFrame) -> DataFrame:
    """Add the ``port`` of the latest map entry as of ``at`` for each row's version and code."""
    join_keys = ["map_job", "numeration"]
    entries = maps.select(
        F.col("job_ref").alias("map_job"),
        "numeration",
        F.col("created_at").alias("since"),
        "id",
        "port",
    )
    intervals = annotate(
        checkpoint(latest_per_key(entries, [*join_keys, "since"], ["id"])),
        join_keys,
        ["since"],
        entry=running_max(F.struct("id", "port")),
        until=lead("since"),
    ).select(*join_keys, "since", "until", "entry.port")
    as_of = F.col("at")
    is_effective = (F.col("since") <= as_of) & (
        F.col("until").isNull() | (as_of < F.col("until"))
    )
    return lookup_join(df, intervals, join_keys, "left", where=is_effective).drop(
        "since", "until"
    )


def answers_as_of(
    requests: DataFrame, updates: DataFrame, maps: DataFrame
) -> DataFrame:
    """Resolve past lookups against the data stored at request time, with a reason for each miss."""
    lookups = requests.select(
        "request_id",
        F.col("barcode").alias("serial_number"),
        F.col("requested_at").alias("at"),
    ).distinct()
    status = (
        F.when(F.col("serial_number").isNull() | F.col("at").isNull(), "invalid")
        .when(F.col("updates_ever") == 0, "unknown")
        .when(F.col("numeration").isNull(), "too_early")
        .when(F.col("port").isNull(), "unmapped")
        .otherwise("ok")
    )
    lookups = checkpoint(lookups)
    update_events = _landings(prefilter_by_keys(updates, lookups, PARCEL))
    results = _with_port_as_of(_with_inputs_as_of(lookups, update_events, maps), maps)
    return results.select("request_id", status.alias("status"), "numeration", "port")


def find_misrouted_scans(
    scans: DataFrame, updates: DataFrame, maps: DataFrame
) -> DataFrame:
    """Return the scans whose port was not mapped to the parcel's depot code at scan time."""
    scan_events = scans.select(
        F.col("id").alias("scan_id"),
        *PARCEL,
        F.col("port").alias("scanned_port"),
        F.col("created_at").alias("at"),
    )
    scans_with_code = _with_inputs_as_of(scan_events, _landings(updates), maps).dropna(
        subset="numeration"
    )
    allowed_ports = maps.groupBy(
        F.col("job_ref").alias("map_job"),
        "numeration",
        F.col("port").alias("scanned_port"),
    ).agg(F.min("created_at").alias("allowed_since"))
    misrouted = lookup_join(
        scans_with_code,
        allowed_ports,
        ["map_job", "numeration", "scanned_port"],
        "left_anti",
        where=F.col("allowed_since") <= F.col("at"),
    )
    return _with_port_as_of(misrouted, maps).select(
        "scan_id",
        *PARCEL,
        "numeration",
        "scanned_port",
        F.col("port").alias("expected_port"),
    )
