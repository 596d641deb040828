"""A sorted index of batch ids or timestamps for range lookups from a large table.

Many jobs need the batch, map version or refresh in effect for each of billions of rows. An
inequality join would run as a nested loop, whereas an axis uses a binary search::

    refreshes = build_axis(notifications, "received_at")
    indexed = refreshes.locate(requests, position=F.col("requested_at"))
    refreshes.point_at(indexed, last_refresh=F.col("position"))
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import Counter
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sortyard.functions.numbers import constant_array
from sortyard.limits import INLINE_POINTS
from sortyard.operators.asof import asof_join
from sortyard.operators.joins import lookup_join
from sortyard.operators.ordered import annotate, row_number, running_sum
from sortyard.operators.skew import as_integer
from sortyard.session import checkpoint

# Bucketizer compares doubles, which represent all integers below this exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


class Axis(ABC):
    """Integer or timestamp points in ascending order, with positions from 1 to ``size``."""

    size: int

    @abstractmethod
    def locate(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add a column per named value with the position of the last point at or before it.

        The position is 0 if the value is null or precedes the first point.
        """

    @abstractmethod
    def point_at(self, rows: DataFrame, **positions: Column) -> DataFrame:
        """Add a column per named position with the point there, or null if out of range."""


def build_axis(
    rows: DataFrame, column: str, *, distinct: bool = True, weight: str | None = None
) -> Axis:
    """Build an axis from the non-null values of ``column``.

    Lists of batches, map versions and refreshes are small even when the logs are large. Up to
    ``INLINE_POINTS`` points are inlined as ``Bucketizer`` splits, which avoids a shuffle or join.
    Otherwise the axis stays distributed and lookups use an as-of join.

    With an integer ``weight`` column, equal values are always merged into one point, and
    ``locate`` returns the cumulative weight at or before a value instead of a position. Weights
    may be negative.
    """
    point = F.col(column).alias("_point")
    points = rows.select(point).dropna()
    if weight:
        points = rows.groupBy(point).agg(F.sum(weight).alias("_weight")).dropna()
    elif distinct:
        points = points.distinct()
    inline_limit = INLINE_POINTS.of(rows.sparkSession)
    collected_points = sorted(
        points.withColumn("_point", as_integer(points, "_point")).take(inline_limit + 1)
    )
    values = [row[0] for row in collected_points]
    if len(values) > inline_limit or any(
        abs(value) >= _MAX_EXACT_DOUBLE_INT for value in values
    ):
        return _DistributedAxis(checkpoint(points))
    weights = dict(collected_points) if weight else Counter(values)
    return _InlineAxis(
        values, weights, isinstance(rows.schema[column].dataType, TimestampType)
    )


class _InlineAxis(Axis):
    def __init__(
        self, points: list[int], weights: dict[int, int], is_timestamp: bool
    ) -> None:
        self.size = len(points)
        self._points = points
        self._weights = weights
        self._is_time = is_timestamp

    def locate(self, rows: DataFrame, **values: Column) -> DataFrame:
        cumulative_weights = list(accumulate(self._weights.values(), initial=0))
        # The extra split above all points keeps the splits valid for an empty axis.
        splits = [-math.inf, *self._weights, _MAX_EXACT_DOUBLE_INT, math.inf]
        positions = constant_array([*cumulative_weights, cumulative_weights[-1]])
        bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
        position = F.zeroifnull(F.get(positions, F.col("_bucket").cast("int")))
        for name, value in values.items():
            numeric_rows = rows.withColumn(
                "_value", F.unix_micros(value) if self._is_time else value
            )
            rows = (
                bucketizer.transform(numeric_rows)
                .withColumn(name, position)
                .drop("_value", "_bucket")
            )
        return rows

    def point_at(self, rows: DataFrame, **positions: Column) -> DataFrame:
        return rows.withColumns(
            {name: self._point(position) for name, position in positions.items()}
        )

    def _point(self, position: Column) -> Column:
        value = F.get(constant_array(self._points), (position - 1).cast("int"))
        return F.timestamp_micros(value) if self._is_time else value


class _DistributedAxis(Axis):
    def __init__(self, points: DataFrame) -> None:
        self.size = points.count()
        self._points = points

    def locate(self, rows: DataFrame, **values: Column) -> DataFrame:
        point = F.col("_point")
        is_weighted = "_weight" in self._points.columns
        cumulative_weight = running_sum(
            "_weight" if is_weighted else point.isNotNull().cast("int")
        )
        for name, value in values.items():
            rows = checkpoint(
                asof_join(
                    rows, self._points, [], value, point, **{name: cumulative_weight}
                )
            )
        return rows

    def point_at(self, rows: DataFrame, **positions: Column) -> DataFrame:
        for name, position in positions.items():
            with_position = rows.withColumn("_position", position.cast("bigint"))
            joined = lookup_join(with_position, self._numbered, ["_position"], "left")
            rows = joined.withColumnRenamed("_point", name).drop("_position")
        return rows

    @cached_property
    def _numbered(self) -> DataFrame:
        return checkpoint(
            annotate(self._points, [], ["_point"], _position=row_number())
        )
