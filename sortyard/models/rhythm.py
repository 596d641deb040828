"""Weekly seasonality: the distribution of network activity by local hour of the week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortyard.functions.numbers import floor_div
from sortyard.functions.times import (
    DAY,
    HOUR,
    WEEK,
    time_bucket_index,
    time_bucket_start,
)
from sortyard.session import checkpoint

HOURS_PER_WEEK = WEEK // HOUR
HOURS_PER_DAY = DAY // HOUR

# Prior strength, in events, for shrinking hourly shares towards the weekday-times-hour model.
_SMOOTHING_EVENTS = 100 * HOURS_PER_WEEK

# An hour is an outlier if its log count is this many standard deviations above its key's mean.
_BURST_DEVIATIONS = 2.5

# Days further than this from every event cannot affect any weekly rate.
_NEAR_DAYS = 12


def hour_of_week(hour: Column, zone: str) -> Column:
    """Convert hours since the epoch to the local hour of the week in ``zone``."""
    local_hour = time_bucket_index(
        F.from_utc_timestamp(time_bucket_start(hour, HOUR), zone), HOUR
    )
    return F.pmod(local_hour, F.lit(HOURS_PER_WEEK))


def with_seasonal_share(
    rows: DataFrame, seasonality: DataFrame, zone: str
) -> DataFrame:
    """Add the ``share`` of weekly events in each row's ``hour``, per ``fit_weekly_seasonality``."""
    with_week_hour = rows.withColumn("week_hour", hour_of_week(F.col("hour"), zone))
    # Safe to broadcast: there is one row per hour of the week, regardless of input size.
    return with_week_hour.join(F.broadcast(seasonality), "week_hour").drop("week_hour")


def cap_outliers(volumes: DataFrame, key: str) -> DataFrame:
    """Cap outlier counts in materialized hourly ``volumes`` before model fitting.

    Otherwise one stuck scanner or replayed file would be learned as a weekly pattern. The cap
    comes from a log-normal fit to all of the key's active hours, regardless of sample size.
    """
    log_count = F.log("count")
    cap = F.exp(F.avg(log_count) + _BURST_DEVIATIONS * F.stddev_pop(log_count))
    caps = volumes.groupBy(key).agg(F.round(cap).cast("bigint").alias("fence"))
    return (
        volumes.join(caps, key)
        .withColumn("count", F.least("count", "fence"))
        .drop("fence")
    )


def network_hourly_counts(
    volumes: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Sum ``count`` across keys for each ``hour`` in a range that covers all ``volumes``.

    Missing hours are zero-filled, except in the middle of gaps lasting many weeks. An invalid date
    that is a thousand years off therefore adds only a few weeks of rows.
    """
    day_offsets = F.sequence(F.lit(-_NEAR_DAYS), F.lit(_NEAR_DAYS))
    days = (
        volumes.select(_epoch_day().alias("day"))
        .distinct()
        .withColumn("offset", F.explode(day_offsets))
    )
    day_starts = days.select(
        ((F.col("day") + F.col("offset")) * HOURS_PER_DAY).alias("start")
    ).distinct()
    zero_counts = day_starts.select(
        F.explode(F.sequence("start", F.col("start") + HOURS_PER_DAY - 1)), F.lit(0)
    )
    return checkpoint(
        volumes.select("hour", "count")
        .union(zero_counts)
        .filter(F.col("hour").between(first_hour, last_hour))
        .groupBy("hour")
        .agg(F.sum("count").alias("count"))
    )


def with_rolling_rates(
    hourly_counts: DataFrame, exposure: Column, **day_windows: tuple[int, int]
) -> DataFrame:
    """Add a rate (``count`` per ``exposure``) for each named window of inclusive day offsets."""
    offsets = [bound for window in day_windows.values() for bound in window]
    offset = F.col("offset")

    def window_rate(first_offset: int, last_offset: int) -> Column:
        is_in_window = offset.between(first_offset, last_offset)
        sums = (F.sum(F.when(is_in_window, F.col(name))) for name in ("count", "time"))
        return F.zeroifnull(F.try_divide(*sums))

    rates = (
        hourly_counts.groupBy(_epoch_day().alias("day"))
        .agg(F.sum("count").alias("count"), F.sum(exposure).alias("time"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(min(offsets)), F.lit(max(offsets))))
        )
        .groupBy((F.col("day") - offset).alias("day"))
        .agg(
            *(window_rate(*window).alias(name) for name, window in day_windows.items())
        )
    )
    return hourly_counts.withColumn("day", _epoch_day()).join(rates, "day").drop("day")


def fit_weekly_seasonality(hourly_counts: DataFrame, zone: str) -> DataFrame:
    """Estimate the ``share`` of weekly events per ``week_hour`` from ``network_hourly_counts``.

    Counts are normalized by a centered seven-day mean to avoid bias from trend and sparse periods.
    With little data, shares shrink towards the product of weekday and hour-of-day effects; with
    more, they approach the empirical rates. The result always has one row per hour of the week.
    """
    spark = hourly_counts.sparkSession
    week_hour = F.col("week_hour")
    week_hour_counts = (
        with_rolling_rates(hourly_counts, F.lit(1), usual=(-3, 3))
        .select(hour_of_week(F.col("hour"), zone).alias("week_hour"), "count", "usual")
        .union(spark.range(HOURS_PER_WEEK).select("id", F.lit(0), F.lit(0)))
        .groupBy(week_hour)
        .agg(F.sum("count").alias("count"), F.sum("usual").alias("usual"))
    )
    week_window = Window.partitionBy(floor_div(week_hour, HOURS_PER_WEEK))
    rate = F.coalesce(F.try_divide("count", "usual"), F.lit(1))
    empirical_share = F.coalesce(
        F.try_divide("rate", F.sum("rate").over(week_window)), F.lit(1 / HOURS_PER_WEEK)
    )
    weekday_share = F.sum("own").over(
        Window.partitionBy(floor_div(week_hour, HOURS_PER_DAY))
    )
    hour_of_day_share = F.sum("own").over(Window.partitionBy(week_hour % HOURS_PER_DAY))
    empirical_weight = F.col("events") / (F.col("events") + _SMOOTHING_EVENTS)
    return checkpoint(
        week_hour_counts.withColumns(
            {"rate": rate, "events": F.sum("count").over(week_window)}
        )
        .withColumn("own", empirical_share)
        .withColumn(
            "share",
            empirical_weight * F.col("own")
            + (1 - empirical_weight) * weekday_share * hour_of_day_share,
        )
        .select(week_hour, "share")
    )


def _epoch_day() -> Column:
    return floor_div(F.col("hour"), HOURS_PER_DAY)
