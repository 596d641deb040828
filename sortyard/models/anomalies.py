"""Detect outages and surges in each depot's hourly volume against a seasonal baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import HOUR, time_bucket_index, time_bucket_start
from sortyard.models.rhythm import (
    network_hourly_counts,
    fit_weekly_seasonality,
    with_rolling_rates,
    with_seasonal_share,
    cap_outliers,
)
from sortyard.operators.joins import lookup_join
from sortyard.operators.latest import value_range
from sortyard.operators.ordered import annotate, lead, running_sum
from sortyard.rules import FEED_ZONE
from sortyard.session import checkpoint

_DEPOT_COL = "logistics_point_id"

# Network-wide volume below this fraction of the baseline indicates a feed failure.
_FEED_GAP_SHARE = 0.25

# Totals per span: the network's update count and its lower and upper expected counts.
_TOTAL_COLS = ("network", "least", "most")


def detect_volume_anomalies(
    updates: DataFrame,
    min_score: float = 9.0,
    surge_factor: float = 2.0,
    zone: str = FEED_ZONE,
) -> DataFrame:
    """Return each depot's statistically significant inactive spans and high-volume hours.

    ``kind`` is ``surge``, ``outage`` or ``feed_gap``. A feed gap is inactivity that also affects
    the other depots, so it needs a backfill rather than a follow-up with the depot.

    The expected hourly volume is the depot's share of the network's weekly volume, times the
    seasonal share of that hour of the week. ``score`` is the Poisson log-likelihood ratio of the
    observed count, so the probability of exceeding it by chance is below ``exp(-score)``. Even a
    long overnight gap therefore scores low, while one inactive peak hour at a busy depot is
    flagged. A surge must also reach ``surge_factor`` times the expected volume, because counts
    at large depots are overdispersed.

    Updates are deduplicated and counted by event time, regardless of arrival time. Weekly volume
    is estimated from the preceding and following weeks. Surges are compared with the higher
    estimate and inactive spans with the lower, unless the other depots were busier in that span.
    Sparse periods, such as late rows dated before the log starts, thus get a local baseline.
    """
    volumes = checkpoint(
        updates.select(_DEPOT_COL, "serial_number", "updated_at")
        .distinct()
        .groupBy(_DEPOT_COL, time_bucket_index("updated_at", HOUR).alias("hour"))
        .count()
    )
    first_hour, last_hour = value_range(volumes, "hour") or (0, 0)
    capped_volumes = checkpoint(cap_outliers(volumes, _DEPOT_COL))
    cumulative_totals = _build_cumulative_totals(
        network_hourly_counts(capped_volumes, first_hour, last_hour),
        last_hour - first_hour + 1,
        zone,
    )
    depot_lifetimes = capped_volumes.groupBy(_DEPOT_COL).agg(
        F.min("hour").alias("start"),
        F.lit(last_hour + 1).alias("end"),
        F.sum("count").alias("total"),
    )
    observed, expected, depot_share, network_count, lower_baseline, upper_baseline = (
        map(F.col, ("observed", "expected", "part", *_TOTAL_COLS))
    )
    depot_shares = _with_span_totals(depot_lifetimes, cumulative_totals).select(
        _DEPOT_COL, (F.col("total") / network_count).alias("part")
    )

    peer_baseline = F.least(
        upper_baseline,
        F.greatest(lower_baseline, F.try_divide(network_count, 1 - depot_share)),
    )
    # Floor the expected count at 1 so a few updates on a near-zero baseline are not a surge.
    expected_if_active = F.greatest(depot_share * upper_baseline, F.lit(1))
    kind = (
        F.when(observed >= surge_factor * expected, "surge")
        .when(
            (observed == 0) & (network_count < _FEED_GAP_SHARE * lower_baseline),
            "feed_gap",
        )
        .when(observed == 0, "outage")
    )
    spans = _with_span_totals(
        _build_activity_spans(volumes, first_hour, last_hour + 1), cumulative_totals
    )
    return (
        lookup_join(spans, checkpoint(depot_shares), [_DEPOT_COL])
        .withColumn(
            "expected",
            F.when(observed == 0, depot_share * peer_baseline).otherwise(
                expected_if_active
            ),
        )
        .select(
            _DEPOT_COL,
            kind.alias("kind"),
            time_bucket_start(F.col("start"), HOUR).alias("starts_at"),
            time_bucket_start(F.col("end"), HOUR).alias("ends_at"),
            observed,
            expected,
            _poisson_score(observed, expected).alias("score"),
        )
        .filter(F.col("kind").isNotNull() & (F.col("score") >= min_score))
    )


def _poisson_score(observed: Column, expected: Column) -> Column:
    return (
        F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
        - observed
        + expected
    )


def _build_activity_spans(
    volumes: DataFrame, start_hour: int, end_hour: int
) -> DataFrame:
    """Return a span with its observed count for each active depot hour and any gap after it."""
    hour = F.col("hour")
    with_next_hour = annotate(
        volumes, [_DEPOT_COL], ["hour"], longest=end_hour - start_hour, next=lead(hour)
    )
    active_span = (hour, hour + 1, F.col("count"))
    inactive_span = (
        hour + 1,
        F.coalesce("next", F.lit(end_hour)),
        F.lit(0).cast("bigint"),
    )
    stacked_spans = F.stack(F.lit(2), *active_span, *inactive_span).alias(
        "start", "end", "observed"
    )
    return with_next_hour.select(_DEPOT_COL, stacked_spans).filter(
        F.col("start") < F.col("end")
    )


def _build_cumulative_totals(
    hourly_counts: DataFrame, num_hours: int, zone: str
) -> DataFrame:
    """Return the cumulative network totals (``before``) at the start and end of each hour."""
    share = F.col("share")
    seasonal_counts = checkpoint(
        with_seasonal_share(
            hourly_counts, fit_weekly_seasonality(hourly_counts, zone), zone
        )
    )
    weekly_rates = with_rolling_rates(
        seasonal_counts, share, earlier=(-6, 0), later=(0, 6)
    )
    baselines = (
        share * bound_fn("earlier", "later") for bound_fn in (F.least, F.greatest)
    )
    hourly_values = dict(zip(_TOTAL_COLS, (F.col("count"), *baselines), strict=True))
    running_sums = {name: running_sum(value) for name, value in hourly_values.items()}
    cumulative = annotate(
        checkpoint(weekly_rates), [], ["hour"], longest=num_hours, **running_sums
    )
    start_totals = F.struct(
        *((F.col(name) - value).alias(name) for name, value in hourly_values.items())
    )
    boundaries = cumulative.select(
        "hour", F.posexplode(F.array(start_totals, F.struct(*_TOTAL_COLS)))
    )
    by_hour = boundaries.groupBy((F.col("hour") + F.col("pos")).alias("hour"))
    return checkpoint(by_hour.agg(F.max("col").alias("before")))


def _with_span_totals(spans: DataFrame, cumulative_totals: DataFrame) -> DataFrame:
    """Add the network totals between each span's ``start`` and ``end`` hours."""
    for bound in ("start", "end"):
        spans = lookup_join(
            spans, cumulative_totals.toDF(bound, f"at_{bound}"), [bound]
        )
    start_totals = F.col("at_start")
    end_totals = F.col("at_end")
    return spans.withColumns(
        {name: end_totals[name] - start_totals[name] for name in _TOTAL_COLS}
    )
