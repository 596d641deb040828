"""Time range operators: hourly splitting, and range joins that avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import (
    HOUR,
    MICROSECOND,
    shift,
    time_bucket_index,
    time_bucket_start,
)
from sortyard.operators.axis import Axis, build_axis
from sortyard.operators.joins import lookup_join
from sortyard.operators.ordered import annotate, remaining_min, running_max, running_sum
from sortyard.session import checkpoint, parallelism

_HOURS_PER_BLOCK = 1024


def count_hour_windows(start: Column, end: Column) -> Column:
    """Count the windows that ``split_hours`` produces for a range with ``start < end``."""
    return (
        time_bucket_index(shift(end, -MICROSECOND), HOUR)
        - time_bucket_index(start, HOUR)
        + 1
    )


def split_hours(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Split each range at UTC hour boundaries. Empty and reversed ranges produce no rows.

    Adds ``piece`` (0-based), ``window_from``, ``window_to`` and ``window_type``, which is
    ``leading`` if the window starts mid-hour, else ``trailing`` if it ends mid-hour, else
    ``normal``. Ranges are first exploded into blocks and repartitioned, so a very long range is
    distributed across tasks and never materialized as a single array.
    """
    range_start, range_end = F.col(start), F.col(end)
    last_index = count_hour_windows(range_start, range_end) - 1
    block = F.col("_block")
    hour = time_bucket_start(
        time_bucket_index(range_start, HOUR) + F.col("piece"), HOUR
    )
    next_hour = shift(hour, HOUR)
    window_type = (
        F.when(range_start > hour, "leading")
        .when(range_end < next_hour, "trailing")
        .otherwise("normal")
    )
    return (
        ranges.filter(range_start < range_end)
        .withColumn(
            "_block",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_HOURS_PER_BLOCK))),
        )
        .repartition(parallelism(ranges.sparkSession), *ranges.columns, block)
        .withColumn(
            "piece",
            F.explode(
                F.sequence(block, F.least(block + _HOURS_PER_BLOCK - 1, last_index))
            ),
        )
        .withColumns(
            {
                "window_from": F.greatest(range_start, hour),
                "window_to": F.least(range_end, next_hour),
                "window_type": window_type,
            }
        )
        .drop("_block")
    )


def range_join(
    points: DataFrame, ranges: DataFrame, at: str, start: str, end: str
) -> DataFrame:
    """Join each point to every range that contains it, with inclusive bounds.

    The range boundaries divide time into bins that each range covers either fully or not at all.
    Only bins that contain a point are indexed. The result is an equi-join on the bin in which every
    exploded range row has a match, regardless of range length or overlap.
    """
    occupied_bins, points, ranges = _assign_range_bins(points, ranges, at, start, end)
    points = occupied_bins.locate(points, _cell=F.col("_place")).drop("_place")
    repartitioned = ranges.repartition(parallelism(ranges.sparkSession))
    range_bins = repartitioned.withColumn(
        "_cell", F.explode(F.sequence("_first", "_last"))
    )
    range_bins = checkpoint(range_bins.drop("_first", "_last"))
    return lookup_join(points, range_bins, ["_cell"]).drop("_cell")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
) -> DataFrame:
    """Join overlapping closed ranges. Two ranges overlap if one starts within the other."""
    left = left.filter(F.col(left_bounds[0]) <= F.col(left_bounds[1]))
    right = right.filter(F.col(right_bounds[0]) <= F.col(right_bounds[1]))
    right_starts_in_left = range_join(right, left, right_bounds[0], *left_bounds)
    return range_join(left, right, left_bounds[0], *right_bounds).unionByName(
        right_starts_in_left.filter(F.col(right_bounds[0]) > F.col(left_bounds[0]))
    )


def with_greatest_range(
    points: DataFrame, ranges: DataFrame, at: str, start: str, end: str, key: str
) -> DataFrame:
    """Add the maximum ``key`` of the closed ranges containing each point; drop unmatched points.

    Avoids joining points to ranges. As in a segment tree, each range is assigned to the first and
    last aligned block of each size that it covers, and each bin looks up its block of each size.
    """
    occupied_bins, points, ranges = _assign_range_bins(points, ranges, at, start, end)
    bin_count = occupied_bins.size
    block_sizes = F.explode(
        F.lit([1 << level for level in range(bin_count.bit_length() or 1)])
    )

    def get_block_id(bin_id: Column) -> Column:
        return F.call_function("div", bin_id, F.col("size"))

    first_block = get_block_id(F.col("_first") - 1) + 1
    last_block = get_block_id(F.col("_last") + 1) - 1
    max_per_block = checkpoint(
        ranges.withColumn("size", block_sizes)
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .groupBy("size", "block")
        .agg(F.max(key).alias(key))
    )
    bins = (
        points.sparkSession.range(1, bin_count + 1)
        .toDF("_cell")
        .withColumn("size", block_sizes)
    )
    bins = bins.withColumn("block", get_block_id(F.col("_cell")))
    matched_bins = lookup_join(bins, max_per_block, ["size", "block"])
    max_per_bin = checkpoint(matched_bins.groupBy("_cell").agg(F.max(key).alias(key)))
    # Mapping bins back to _place moves less data than indexing the large, wide points table.
    max_per_bin = checkpoint(
        occupied_bins.point_at(max_per_bin, _place=F.col("_cell")).drop("_cell")
    )
    return lookup_join(points, max_per_bin, ["_place"]).drop("_place")


def _assign_range_bins(
    points: DataFrame, ranges: DataFrame, at: str, start: str, end: str
) -> tuple[Axis, DataFrame, DataFrame]:
    """Split time into bins at all range boundaries and index the bins that contain a point.

    Returns the axis of the occupied bins' positions among all bins, the points with their bin's
    ``_place``, and the ranges with the ``_first`` and ``_last`` position they cover on that axis.
    """
    ranges = checkpoint(ranges.filter(F.col(start) <= F.col(end)))
    bin_edges = ranges.select(
        F.explode(F.array(start, shift(end, MICROSECOND))).alias("edge")
    )
    bins = build_axis(bin_edges, "edge")
    points = checkpoint(bins.locate(points, _place=F.col(at)))
    occupied_bins = build_axis(points, "_place")
    first_bin = F.col("_first")
    last_bin = F.col("_last")
    ranges = bins.locate(ranges, _start=F.col(start), _end=F.col(end))
    ranges = occupied_bins.locate(
        ranges, _first=F.col("_start") - 1, _last=F.col("_end")
    )
    return (
        occupied_bins,
        points,
        ranges.withColumn("_first", first_bin + 1)
        .withColumn("_last", last_bin.cast("bigint"))
        .filter(first_bin <= last_bin)
        .drop("_start", "_end"),
    )


def with_range_count(
    points: DataFrame,
    ranges: DataFrame,
    at: str,
    start: str,
    end: str,
    name: str,
    *,
    copies: str | None = None,
) -> DataFrame:
    """Add a column ``name`` with the number of closed ranges that contain each point.

    Computed as ranges started minus ranges ended. Each range is weighted by the column named in
    ``copies``, or by 1 if it is omitted.
    """
    weight = (F.col(copies) if copies else F.lit(1)).alias("_copies")
    ranges = checkpoint(
        ranges.filter(F.col(start) <= F.col(end)).select(start, end, weight)
    )
    deltas = F.stack(
        F.lit(2), start, "_copies", shift(end, MICROSECOND), -F.col("_copies")
    )
    boundary_axis = build_axis(
        ranges.select(deltas.alias("edge", "step")), "edge", weight="step"
    )
    return boundary_axis.locate(points, **{name: F.col(at)})


def range_totals(
    points: DataFrame, ranges: DataFrame, at: str, key: str, start: str, end: str
) -> DataFrame:
    """Count the points in each closed range and find their earliest and latest timestamps.

    Returns ``key``, ``points``, ``first_at`` and ``last_at`` for ranges with at least one point.
    Each count is the difference of a running sum at the two bounds, which avoids a range join.
    """
    start_event, point_event, end_event = 0, 1, 2
    event_type = F.col("turn")
    point_counts = points.groupBy(F.col(at).alias("at")).agg(
        F.count(at).alias("weight")
    )
    boundary_events = ranges.filter(F.col(start) <= F.col(end)).select(
        key,
        F.stack(F.lit(2), start, F.lit(start_event), end, F.lit(end_event)).alias(
            "at", "turn"
        ),
    )
    events = checkpoint(
        point_counts.filter(F.col("weight") > 0)
        .withColumn("turn", F.lit(point_event))
        .unionByName(boundary_events, allowMissingColumns=True)
    )
    point_time = F.when(event_type == point_event, F.col("at"))
    running_totals = annotate(
        events,
        [],
        ["at", "turn", key],
        passed=running_sum("weight"),
        last_passed=running_max(point_time),
        next_ahead=remaining_min(point_time),
    )
    return (
        running_totals.filter(event_type != point_event)
        .groupBy(key)
        .agg(
            (F.max("passed") - F.min("passed")).alias("points"),
            F.min("next_ahead").alias("first_at"),
            F.max("last_passed").alias("last_at"),
        )
        .filter(F.col("points") > 0)
    )
