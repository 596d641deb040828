"""Reports on depots and on parcel traffic along the lanes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.text import depot_code
from sortyard.functions.times import SECOND, duration_micros, micros_between
from sortyard.operators.ordered import annotate, lag
from sortyard.operators.ranks import exact_median
from sortyard.plans.parcels import EVENT_ORDER
from sortyard.plans.state import PARCEL
from sortyard.session import checkpoint

LANE = ["from_point", "to_point"]


def directory(updates: DataFrame) -> DataFrame:
    """Summarize names and updates per depot and code, with the number of depots using that code."""
    name_stats = updates.groupBy("logistics_point_id", "logistics_point_name").agg(
        F.count("*").alias("update_count"),
        F.min("updated_at").alias("first_seen"),
        F.max(F.struct(*EVENT_ORDER)).alias("latest"),
    )
    entries = checkpoint(
        name_stats.groupBy("logistics_point_id", depot_code().alias("numeration")).agg(
            F.sum("update_count").alias("update_count"),
            F.count("*").alias("name_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("latest.updated_at").alias("last_seen"),
            F.max_by("logistics_point_name", "latest").alias("latest_name"),
        )
    )
    depots_per_code = entries.groupBy("numeration").agg(
        F.count("*").alias("depots_with_code")
    )
    return entries.join(depots_per_code, "numeration").select(
        *entries.columns, "depots_with_code"
    )


def moves(updates: DataFrame) -> DataFrame:
    """Return one row per update whose depot differs from the parcel's previous update."""
    previous = F.col("left")
    depot_id = F.col("logistics_point_id")
    events = updates.select(*PARCEL, *EVENT_ORDER, depot_id)
    return (
        annotate(
            events, PARCEL, EVENT_ORDER, left=lag(F.struct(depot_id, "updated_at"))
        )
        .filter(previous["logistics_point_id"] != depot_id)
        .select(
            *PARCEL,
            "id",
            previous["logistics_point_id"].alias("from_point"),
            depot_id.alias("to_point"),
            micros_between(previous["updated_at"], "updated_at").alias("micros"),
        )
    )


def move_statistics(updates: DataFrame) -> DataFrame:
    """Compute move and parcel counts and the mean and exact median duration for each lane."""
    all_moves = checkpoint(moves(updates))
    # Sum as a decimal to avoid overflow and keep the result independent of row order.
    total_micros = F.sum(F.col("micros").cast("decimal(28, 0)")).cast("double")
    lane_stats = all_moves.groupBy(LANE).agg(
        F.count("*").alias("moves"),
        F.count_distinct(*PARCEL).alias("parcels"),
        (total_micros / F.count("*") / duration_micros(SECOND)).alias("mean_seconds"),
    )
    medians = exact_median(all_moves, LANE, "micros", "id")
    median_seconds = (F.col("median") / duration_micros(SECOND)).alias("median_seconds")
    return lane_stats.join(medians.select(*LANE, median_seconds), LANE)


def regular_lanes(updates: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return lanes with at least ``min_percent`` of their origin depot's outbound moves."""
    lane_counts = checkpoint(moves(updates).groupBy(LANE).count())
    outbound_counts = lane_counts.groupBy("from_point").agg(
        F.sum("count").alias("leaving")
    )
    is_regular = F.col("count") * 100 >= F.col("leaving") * min_percent
    return (
        lane_counts.join(outbound_counts, "from_point").filter(is_regular).select(LANE)
    )
