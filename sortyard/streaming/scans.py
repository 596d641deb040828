"""Streaming jobs over the scan log: per-port load and update-to-scan latency.

Both log their input partitioned by day, and recompute only the results a micro-batch can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.functions.numbers import floor_div
from sortyard.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    shift,
    time_bucket_index,
    time_bucket_start,
    whole_units_between,
)
from sortyard.operators.asof import asof_join
from sortyard.operators.joins import lookup_join
from sortyard.operators.ordered import remaining_min
from sortyard.plans.state import PARCEL
from sortyard.sources.commits import KeyedTable, PartitionedTable
from sortyard.streaming.base import StreamJob


class _TimePartitionedLog(PartitionedTable):
    """A log partitioned by day, or by time bucket (``slot``) if its ``length`` exceeds a day."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, length: timedelta
    ) -> None:
        self._slots_per_period = max(DAY // length, 1)
        super().__init__(spark, path, schema, self._period_at(0))

    def near(self, new_rows: DataFrame, max_offset: int) -> DataFrame:
        """Read only the partitions within ``max_offset`` slots of any row in ``new_rows``."""
        periods = F.sequence(self._period_at(-max_offset), self._period_at(max_offset))
        affected_periods = (
            new_rows.select("slot").distinct().select(F.explode(periods)).distinct()
        )
        return self.read_periods([period for (period,) in affected_periods.collect()])

    def _period_at(self, offset: int) -> Column:
        return floor_div(F.col("slot") + offset, self._slots_per_period)


class PortLoad(StreamJob):
    """Maintains scan counts and exact distinct parcel counts per port over a sliding window."""

    name = "port-load"

    def __init__(
        self,
        scans: DataFrame,
        folder: str,
        length: timedelta = HOUR,
        slide: timedelta = timedelta(minutes=15),
    ) -> None:
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        slot = time_bucket_index("created_at", slide).alias("slot")
        super().__init__(scans.select(slot, "port", *PARCEL), folder)
        self._slide = slide
        self._reach = length // slide - 1
        self._visits = _TimePartitionedLog(
            self.spark,
            f"{folder}/port_visits",
            "slot bigint, port int, serial_number string, count bigint",
            slide,
        )
        self._loads = KeyedTable(
            self.spark,
            f"{folder}/port_load",
            "window_start timestamp, port int, scans bigint, parcels bigint",
            keys=["window_start", "port"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        new_counts = self._visits.append(batch.groupBy(batch.columns).count(), label)
        join_keys = ["window", "port"]
        affected_keys = self._in_windows(new_counts).select(join_keys).distinct()
        scan_counts = self._in_windows(self._visits.near(new_counts, self._reach))
        loads = (
            lookup_join(scan_counts, affected_keys, join_keys, "left_semi")
            .groupBy(
                time_bucket_start(F.col("window"), self._slide).alias("window_start"),
                "port",
            )
            .agg(
                F.sum("count").alias("scans"),
                F.count_distinct(*PARCEL).alias("parcels"),
            )
        )
        self._loads.upsert(loads, label)

    def result(self) -> DataFrame:
        return self._loads.read()

    def _in_windows(self, scan_counts: DataFrame) -> DataFrame:
        slot = F.col("slot")
        return scan_counts.withColumn(
            "window", F.explode(F.sequence(slot - self._reach, slot))
        )


class UpdateScanMatch(StreamJob):
    """Matches each update to the next scan of its parcel within ``tolerance``.

    Uses an as-of join. A stream-stream join would pair every update of a shared barcode with each
    of its scans, and could not retract a match when an earlier scan arrives late.
    """

    name = "update-scan-match"

    def __init__(
        self,
        updates: DataFrame,
        scans: DataFrame,
        folder: str,
        tolerance: timedelta = DAY,
    ) -> None:
        events = updates.select(
            "id", *PARCEL, F.col("updated_at").alias("at")
        ).unionByName(
            scans.withColumnRenamed("created_at", "at"), allowMissingColumns=True
        )
        super().__init__(
            events.withColumn("slot", time_bucket_index("at", tolerance)), folder
        )
        self._within = tolerance
        self._events = _TimePartitionedLog(
            self.spark,
            f"{folder}/updates_and_scans",
            "serial_number string, slot bigint, at timestamp, id bigint, port int",
            tolerance,
        )
        self._matches = KeyedTable(
            self.spark,
            f"{folder}/update_scan_matches",
            "update_id bigint, serial_number string, scan_id bigint, port int, wait_ms bigint",
            keys=["update_id"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        events = self._affected_by(self._events.append(batch, label))
        is_scan = F.col("port").isNotNull()
        event_time = F.col("at")
        next_scan = F.col("next_scan")
        updates_and_scans = events.filter(is_scan | F.col("may_change")).select(
            *PARCEL,
            "port",
            F.when(~is_scan, F.col("id")).alias("id"),
            F.when(~is_scan, event_time).alias("at"),
            F.when(is_scan, F.struct(event_time, "id", "port")).alias("scan"),
        )
        joined = asof_join(
            updates_and_scans,
            is_scan,
            PARCEL,
            event_time,
            F.col("scan.at"),
            forward=True,
            next_scan=remaining_min("scan"),
        ).withColumn(
            "next_scan",
            F.when(next_scan["at"] <= shift(event_time, self._within), next_scan),
        )
        matches = joined.select(
            F.col("id").alias("update_id"),
            *PARCEL,
            next_scan["id"].alias("scan_id"),
            next_scan["port"].alias("port"),
            whole_units_between(event_time, next_scan["at"], MILLISECOND).alias(
                "wait_ms"
            ),
        )
        self._matches.upsert(matches, label)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _affected_by(self, new_events: DataFrame) -> DataFrame:
        """Return potentially affected updates, flagged ``may_change``, and candidate scans."""
        if len(self._events.commits()) == 1:
            return new_events.withColumn("may_change", F.lit(True))
        offset = F.col("offset")
        affected_keys = (
            new_events.withColumn("offset", F.explode(F.lit([-1, 0, 1])))
            .groupBy(*PARCEL, (F.col("slot") + offset).alias("slot"))
            .agg(F.bool_or(offset <= 0).alias("may_change"))
        )
        return lookup_join(
            self._events.near(new_events, 1), affected_keys, [*PARCEL, "slot"]
        )
