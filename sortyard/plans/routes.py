"""Parcel-to-port route assignment and route log analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.operators.axis import Axis, build_axis
from sortyard.operators.joins import lookup_join, salted_join
from sortyard.operators.latest import latest_per_key
from sortyard.operators.ordered import SlicedWindow, annotate, lead, lag, running_max
from sortyard.plans.maps import get_latest_version, served_ports
from sortyard.plans.state import PARCEL
from sortyard.session import checkpoint

_MAX_ID = 2**63 - 1


def assign_routes(state: DataFrame, map_entries: DataFrame) -> DataFrame:
    """Add ``port`` and ``map_job`` from a single map version, dropping unmapped parcels."""
    return lookup_join(state, served_ports(map_entries), ["numeration"])


def last_inserted(df: DataFrame) -> DataFrame:
    """Return the row with the highest id per parcel from the snapshots or the route log."""
    return latest_per_key(df.drop("created_at"), PARCEL, ["id"])


def route_candidates(state: DataFrame, map_entries: DataFrame) -> DataFrame:
    """Join snapshot rows to all map entries for their depot code, keeping both sides' ids.

    ``is_served`` flags the match with the code's last entry. ``map_entries`` is one map version
    from a single payload, so each code's partition is small enough for a regular window function.
    """
    last_entry_id = F.max("id").over(Window.partitionBy("numeration"))
    candidate_entries = map_entries.select(
        "numeration",
        F.col("id").alias("sortmap_ref"),
        "port",
        F.col("job_ref").alias("map_job"),
        (F.col("id") == last_entry_id).alias("is_served"),
    )
    parcels = state.select(
        F.col("id").alias("acc_ref"),
        *PARCEL,
        F.col("job_ref").alias("state_job"),
        "numeration",
    )
    return lookup_join(parcels, candidate_entries, ["numeration"])


def logged_routes(route_log: DataFrame) -> DataFrame:
    """Return the served routes: each barcode's latest logged port and its ``route_id``."""
    return route_log.groupBy(*PARCEL).agg(
        F.max("id").alias("route_id"), F.max_by("port", "id").alias("port")
    )


def port_periods(route_log: DataFrame) -> DataFrame:
    """Collapse each barcode's consecutive rows with the same ``port`` into validity intervals.

    At any point in time, the served route is the one with the highest id logged so far for that
    barcode. ``valid_to`` is null for the current port.
    """
    window = SlicedWindow(route_log, PARCEL, ["created_at"])
    latest_per_timestamp = route_log.groupBy(*PARCEL, "created_at").agg(
        F.max("id").alias("id"), F.max_by("port", "id").alias("port")
    )
    port = F.col("served.port")
    served = checkpoint(
        window.annotate(
            latest_per_timestamp, served=running_max(F.struct("id", "port"))
        )
    )
    with_previous_port = window.annotate(window.with_slices(served), before=lag(port))
    port_changes = with_previous_port.filter(~port.eqNullSafe(F.col("before")))
    return window.annotate(port_changes, valid_to=lead("created_at")).select(
        *PARCEL, port, F.col("created_at").alias("valid_from"), "valid_to"
    )


def routed_versions(route_log: DataFrame, ref_col: str, inputs: DataFrame) -> DataFrame:
    """Return each version of ``inputs`` referenced by ``ref_col`` and when it was first logged."""
    first_refs = route_log.groupBy(F.col(ref_col).alias("id")).agg(
        F.min("created_at").alias("at")
    )
    versions = first_refs.join(inputs.select("id", "job_ref"), "id")
    return versions.groupBy("job_ref").agg(F.min("at").alias("at"))


def route_changes(old_routes: DataFrame, new_routes: DataFrame) -> DataFrame:
    """Classify each parcel's route change. Parcels missing from ``new_routes`` keep their port."""
    old_port = F.col("old_port")
    new_port = F.col("new_port")
    outcome = (
        F.when(old_port.isNull(), "added")
        .when(new_port.isNull(), "kept")
        .when(old_port == new_port, "same")
        .otherwise("moved")
    )
    old = old_routes.select(*PARCEL, F.col("port").alias("old_port"))
    new = new_routes.select(*PARCEL, F.col("port").alias("new_port"))
    return old.join(new, "serial_number", "full").select(
        *PARCEL,
        old_port,
        F.coalesce(new_port, old_port).alias("port"),
        outcome.alias("outcome"),
    )


def lineage(route_log: DataFrame, snapshots: DataFrame, maps: DataFrame) -> DataFrame:
    """Trace each served route to its snapshot row and map entry, and flag outdated routes."""
    source_rows = snapshots.select(
        F.col("id").alias("acc_ref"), F.col("job_ref").alias("state_job"), "numeration"
    )
    map_entries = maps.select(
        F.col("id").alias("sortmap_ref"), F.col("job_ref").alias("map_job")
    )
    current_codes = snapshots.groupBy(*PARCEL).agg(
        F.max_by("numeration", "id").alias("current_numeration")
    )
    valid_ports = get_latest_version(maps).select(
        F.col("numeration").alias("current_numeration"),
        "port",
        F.lit(True).alias("is_valid"),
    )
    routes = last_inserted(route_log).join(current_codes, "serial_number", "left")
    routes = salted_join(routes, source_rows, ["acc_ref"], "left", like=route_log)
    routes = lookup_join(routes, map_entries, ["sortmap_ref"], "left")
    routes = lookup_join(
        routes, valid_ports.distinct(), ["current_numeration", "port"], "left"
    )
    return routes.select(
        *PARCEL,
        "port",
        "state_job",
        "numeration",
        "map_job",
        "current_numeration",
        F.col("is_valid").isNull().alias("is_outdated"),
    )


def _last_id_before(next_job_col: str) -> Column:
    return F.coalesce(F.col(next_job_col) - 1, F.lit(_MAX_ID))


def _last_listings(maps: DataFrame, versions: Axis) -> DataFrame:
    """Forward-fill each code's latest listing per ``version``, with the last id it was valid at."""
    version = F.col("version")
    listings = annotate(
        versions.locate(served_ports(maps), version=F.col("map_job")),
        ["numeration"],
        ["version"],
        longest=versions.size,
        listed_again=lead("version"),
    )
    fill_end_version = F.coalesce(F.col("listed_again") - 1, F.lit(versions.size))
    return versions.point_at(listings, next_map=version + 1).select(
        "numeration",
        "map_job",
        "port",
        _last_id_before("next_map").alias("listed_through"),
        F.explode(F.sequence(version, fill_end_version)).alias("version"),
    )


def last_routed_ports(
    code_history: DataFrame, maps: DataFrame, derivations: Axis
) -> DataFrame:
    """Return each parcel's port from the latest of the ``derivations`` that routed it.

    ``code_history`` holds each parcel's ``numeration`` effective from each ``job_ref``. A
    derivation uses the codes and map version in effect at its own id. Derivations are not
    replayed: a parcel's code and a version's entry for that code are each valid over a range of
    ids, so the result is taken from the end of the last overlap between those ranges.
    """
    versions = build_axis(maps, "job_ref")
    code_ranges = annotate(
        code_history.select(*PARCEL, "job_ref", "numeration"),
        PARCEL,
        ["job_ref"],
        longest=derivations.size + 1,
        next_job=lead("job_ref"),
    ).withColumn("through", _last_id_before("next_job"))
    code_ranges = versions.locate(code_ranges, version=F.col("through"))
    overlaps = (
        lookup_join(
            code_ranges, _last_listings(maps, versions), ["numeration", "version"]
        )
        .withColumn("through", F.least("through", "listed_through"))
        .filter(F.col("through") >= F.col("job_ref"))
        .select(*PARCEL, "through", "numeration", "map_job", "port")
    )
    latest = latest_per_key(overlaps, PARCEL, ["through"])
    latest = derivations.locate(latest, position=F.col("through"))
    return derivations.point_at(latest, derivation=F.col("position")).drop(
        "through", "position"
    )
