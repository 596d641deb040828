"""Route maps: the versioned lookup table from depot code to sorter port.

A version may list a code several times. Every entry is a candidate, and the last one is served.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.numbers import parse_integer
from sortyard.functions.payloads import is_json_array, parse_json_objects
from sortyard.functions.text import depot_code
from sortyard.operators.axis import build_axis
from sortyard.operators.latest import latest_per_key
from sortyard.operators.ordered import annotate, lead, running_sum
from sortyard.plans.state import PARCEL, UPDATE_ORDER, to_state_rows
from sortyard.schemas import MAP_FIELDS, MAP_JOB
from sortyard.session import checkpoint


def get_latest_version(maps: DataFrame) -> DataFrame:
    """Return the entries of the version with the highest job id."""
    return maps.filter(F.col("job_ref") == maps.agg(F.max("job_ref")).scalar())


def served_ports(maps: DataFrame) -> DataFrame:
    """Return the ``port`` of the last entry for each version (``map_job``) and ``numeration``."""
    entries = maps.select(F.col("job_ref").alias("map_job"), "numeration", "id", "port")
    return latest_per_key(entries, ["map_job", "numeration"], ["id"]).drop("id")


def to_payload(entries: DataFrame) -> DataFrame:
    """Serialize a stored version to a single-row JSON ``payload`` for republishing.

    The version was exploded from one such payload, so it is known to fit in a single row.
    """
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("id", F.struct(*MAP_FIELDS).alias("entry")))
    )
    return entries.agg(F.to_json(sorted_entries["entry"]).alias("payload"))


def pending_versions(jobs: DataFrame, maps: DataFrame) -> DataFrame:
    """Return map jobs without stored rows, with parsed ``entries`` and any rejection ``reason``."""
    payload = F.col("payload")
    entries = F.col("entries")
    parsed = F.transform(
        parse_json_objects(payload, MAP_FIELDS),
        lambda entry: F.struct(
            depot_code(entry["numeration"]).alias("numeration"),
            parse_integer(entry["port"], "int").alias("port"),
        ),
    )
    reason = (
        F.when(entries.isNull(), "not_an_array")
        .when(F.size(entries) == 0, "no_entries")
        .when(F.exists(entries["numeration"], F.isnull), "bad_numeration")
        .when(F.exists(entries["port"], F.isnull), "bad_port")
    )
    return (
        jobs.filter(F.col("job_type") == MAP_JOB)
        .withColumnRenamed("id", "job_ref")
        .join(maps.select("job_ref").distinct(), "job_ref", "left_anti")
        .select(
            "job_ref",
            "created_at",
            F.when(is_json_array(payload), parsed).alias("entries"),
        )
        .withColumn("reason", reason)
    )


def version_entries(versions: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``pending_versions`` to one row per entry, with ``pos`` and ``is_accepted``."""
    is_accepted = F.col("reason").isNull().alias("is_accepted")
    entries = versions.select("*", F.posexplode("entries").alias("pos", "entry"))
    return entries.select("job_ref", "pos", "entry.*", is_accepted, *extra_cols)


def code_coverage(state: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the depot codes of one map version with those of the parcels in ``state``."""
    mapped_codes = (
        entries.groupBy("numeration", "port")
        .agg(F.count("*").alias("entries"), F.max("id").alias("id"))
        .groupBy("numeration")
        .agg(
            F.sum("entries").alias("entries"),
            F.sort_array(F.collect_list("port")).alias("ports"),
            F.max_by("port", "id").alias("chosen_port"),
        )
    )
    parcel_counts = state.groupBy("numeration").agg(F.count("*").alias("parcels"))
    status = (
        F.when(F.col("entries").isNull(), "unmapped")
        .when(F.col("parcels").isNull(), "unused")
        .when(F.size("ports") > 1, "ambiguous")
        .otherwise("ok")
    )
    return parcel_counts.join(mapped_codes, "numeration", "full").select(
        "numeration",
        F.zeroifnull("parcels").alias("parcels"),
        F.zeroifnull("entries").alias("entries"),
        F.array_join(F.col("ports").cast("array<string>"), ",").alias("ports"),
        "chosen_port",
        status.alias("status"),
    )


def preview_publication(
    versions: DataFrame, entries: DataFrame, state: DataFrame
) -> DataFrame:
    """Preview the impact of each valid ``pending_versions`` row on the parcels in ``state``.

    Relative to the current map ``entries``, parcels are ``moved`` to another port, ``gained`` or
    ``lost``. The busiest port shows whether a version would overload one exit. Parcels are
    pre-aggregated by code, so additional versions add no work on the large side of the join.
    """
    current_ports = served_ports(entries).select(
        "numeration", F.col("port").alias("old_port")
    )
    parcel_counts = checkpoint(
        state.groupBy("numeration").count().join(current_ports, "numeration", "left")
    )
    proposed = (
        version_entries(versions).filter("is_accepted").withColumnRenamed("pos", "id")
    )

    def count_parcels(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    port = F.col("port")
    old_port = F.col("old_port")
    routed = F.col("routed")
    currently_routed = parcel_counts.agg(count_parcels(old_port.isNotNull())).scalar()
    return (
        served_ports(proposed)
        .join(parcel_counts, "numeration", "left")
        .groupBy("map_job", "port")
        .agg(
            count_parcels(F.lit(True)).alias("routed"),
            count_parcels(old_port != port).alias("moved"),
            count_parcels(old_port.isNull()).alias("gained"),
        )
        .groupBy("map_job")
        .agg(
            F.min_by(port, F.struct(-routed, port)).alias("busiest_port"),
            F.max(routed).alias("busiest_port_parcels"),
            *(F.sum(name).alias(name) for name in ("routed", "moved", "gained")),
        )
        .withColumn("lost", currently_routed - (routed - F.col("gained")))
    )


def change_impact(maps: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each code whose port changed between versions, with its parcel count at that time.

    An update emits +1 for its code at the first version where it is visible, and -1 at the first
    version where it is superseded. A running sum of these deltas gives the counts for all versions.
    """
    version_axis = build_axis(maps, "job_ref")
    version, port = F.col("version"), F.col("port")
    versioned_updates = version_axis.locate(
        to_state_rows(updates), version=F.col("job_ref")
    ).withColumn("version", version + 1)
    intervals = annotate(
        latest_per_key(versioned_updates, [*PARCEL, "version"], UPDATE_ORDER),
        PARCEL,
        ["version"],
        longest=version_axis.size + 1,
        replaced=lead("version"),
    )
    deltas = intervals.select(
        "numeration",
        F.stack(F.lit(2), version, F.lit(1), "replaced", F.lit(-1)).alias(
            "version", "gain"
        ),
    )
    null_port = F.lit(None)
    stacked_ports = F.stack(
        F.lit(2), version, null_port, port, version + 1, port, null_port
    )
    ports = version_axis.locate(served_ports(maps), version=F.col("map_job")).select(
        "numeration", stacked_ports.alias("version", "old_port", "new_port")
    )
    code_versions = (
        deltas.unionByName(ports, allowMissingColumns=True)
        .filter(version <= version_axis.size)
        .groupBy("numeration", "version")
        .agg(
            F.sum("gain").alias("gain"),
            F.max("old_port").alias("old_port"),
            F.max("new_port").alias("new_port"),
        )
    )
    port_changes = annotate(
        code_versions,
        ["numeration"],
        ["version"],
        longest=version_axis.size,
        parcels=running_sum("gain"),
    ).filter((version > 1) & ~F.col("old_port").eqNullSafe(F.col("new_port")))
    return version_axis.point_at(port_changes, map_job=version).select(
        "map_job", "numeration", "old_port", "new_port", "parcels"
    )
