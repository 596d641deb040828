"""Forecast hourly scan volume per port."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.functions.times import (
    HOUR,
    epoch_micros,
    duration_micros,
    time_bucket_index,
    time_bucket_start,
)
from sortyard.models.rhythm import (
    HOURS_PER_WEEK,
    network_hourly_counts,
    fit_weekly_seasonality,
    with_seasonal_share,
    cap_outliers,
)
from sortyard.rules import FEED_ZONE
from sortyard.session import checkpoint


def forecast(
    scans: DataFrame,
    start: datetime,
    hours: int = HOURS_PER_WEEK,
    half_life: timedelta = timedelta(days=3),
    zone: str = FEED_ZONE,
) -> DataFrame:
    """Forecast ``expected_scans`` for every known port and each whole hour from ``start``.

    Weekly seasonality is pooled across ports, since a single port has too few scans to estimate
    it. Each port's weekly volume is an exponentially weighted average with the given
    ``half_life``, because a new route map can abruptly shift traffic between ports. The model is
    fitted on all scans before ``start`` and ignores later ones.
    """
    start_hour = epoch_micros(start) // duration_micros(HOUR)
    hour = F.col("hour")
    volumes = checkpoint(
        scans.filter(F.col("created_at") < time_bucket_start(F.lit(start_hour), HOUR))
        .groupBy("port", time_bucket_index("created_at", HOUR).alias("hour"))
        .count()
    )
    volumes = checkpoint(cap_outliers(volumes, "port"))
    earliest_hour = volumes.agg(F.coalesce(F.min(hour), F.lit(start_hour - 1))).first()[
        0
    ]
    seasonality = fit_weekly_seasonality(
        network_hourly_counts(volumes, earliest_hour, start_hour - 1), zone
    )

    weight = F.pow(0.5, (start_hour - hour) / (half_life / HOUR))
    training_hours = with_seasonal_share(
        scans.sparkSession.range(earliest_hour, start_hour).toDF("hour"),
        seasonality,
        zone,
    )
    weighted_weeks = training_hours.agg(F.sum(weight * F.col("share"))).first()[0]
    weekly_volumes = volumes.groupBy("port").agg(
        (F.sum(weight * F.col("count")) / weighted_weeks).alias("weekly_scans")
    )
    forecast_hours = weekly_volumes.withColumn(
        "hour", F.explode(F.sequence(F.lit(start_hour), F.lit(start_hour + hours - 1)))
    )
    return with_seasonal_share(forecast_hours, seasonality, zone).select(
        "port",
        time_bucket_start(hour, HOUR).alias("hour_start"),
        (F.col("weekly_scans") * F.col("share")).alias("expected_scans"),
    )
