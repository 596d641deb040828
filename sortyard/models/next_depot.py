"""Predict a parcel's next depot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import timestamp_literal
from sortyard.operators.joins import lookup_join
from sortyard.operators.ordered import annotate, lag, row_number
from sortyard.plans.parcels import EVENT_ORDER
from sortyard.plans.state import PARCEL
from sortyard.session import checkpoint

_DEPOT_COL = "logistics_point_id"

# Once a barcode exceeds this many updates, it is treated as a label shared by many parcels.
_SHARED_LABEL_UPDATES = 25

# Minimum transition count needed to predict a destination from both depot and barcode type.
_MIN_SUPPORT = 5


def predict_next_depot(updates: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the parcel's most likely next depot for each update at or after ``train_before``.

    Uses a Markov model with back-off. Individual parcels follow regular routes while shared labels
    do not, so it prefers the depot's most frequent destination for that barcode type. It falls
    back to the depot's most frequent destination overall, then to the busiest other depot.
    """
    depot = F.col(_DEPOT_COL)
    history = checkpoint(
        annotate(
            updates.select(*PARCEL, *EVENT_ORDER, depot),
            PARCEL,
            EVENT_ORDER,
            origin=lag(depot),
            seen=row_number(),
        ).drop(*PARCEL)
    )
    is_training = F.col("updated_at") < timestamp_literal(train_before)
    was_shared = (F.col("seen") - 1 > _SHARED_LABEL_UPDATES).alias("is_shared")
    arrival_counts = checkpoint(
        history.filter(is_training).groupBy("origin", was_shared, depot).count()
    )

    volumes = arrival_counts.groupBy(depot).agg(F.sum("count").alias("count"))
    busiest_depots = [row[0] for row in volumes.orderBy(F.desc("count"), depot).take(2)]
    fallbacks = [
        F.when(depot != candidate, F.lit(candidate).cast("bigint"))
        for candidate in busiest_depots
    ]

    transitions = arrival_counts.filter(F.col("origin") != depot).withColumnsRenamed(
        {_DEPOT_COL: "destination"}
    )
    transitions = transitions.withColumnRenamed("origin", _DEPOT_COL)
    is_shared = F.col("seen") > _SHARED_LABEL_UPDATES
    scored = history.filter(~is_training).withColumn("is_shared", is_shared)
    for output_col, context_cols, min_support in (
        ("by_kind", [_DEPOT_COL, "is_shared"], _MIN_SUPPORT),
        ("by_depot", [_DEPOT_COL], 1),
    ):
        scored = lookup_join(
            scored,
            _most_frequent_destinations(
                transitions, context_cols, min_support, output_col
            ),
            context_cols,
            "left",
        )
    prediction = F.coalesce("by_kind", "by_depot", *fallbacks)
    return scored.select(
        F.col("id").alias("update_id"), depot, prediction.alias("predicted_point")
    )


def _most_frequent_destinations(
    transitions: DataFrame,
    context_cols: Sequence[str],
    min_support: int,
    output_col: str,
) -> DataFrame:
    """Return each context's most frequent destination, if seen at least ``min_support`` times."""
    counts = transitions.groupBy(*context_cols, "destination").agg(
        F.sum("count").alias("count")
    )
    top_destination = F.min_by("destination", F.struct(-F.col("count"), "destination"))
    return (
        counts.filter(F.col("count") >= min_support)
        .groupBy(*context_cols)
        .agg(top_destination.alias(output_col))
    )
