"""Evaluate models against simple baselines on held-out data and check for data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sortyard.functions.times import DAY, HOUR, WEEK, timestamp_literal
from sortyard.models.anomalies import detect_volume_anomalies
from sortyard.models.ghost_risk import ghost_risk
from sortyard.models.next_depot import predict_next_depot
from sortyard.models.port_load import forecast
from sortyard.queries import estimates
from sortyard.queries.defaults import (
    FORECAST_START,
    GHOST_TRAINING_END,
    MOVE_TRAINING_END,
)
from sortyard.sources.tables import read_table, read_tables
from tests.support.frames import assert_rows, make_df, collect_rows, write_tables
from tests.support.sorter import day


@pytest.fixture(scope="module")
def data_dir(example_data) -> str:
    return str(example_data / "sf0.1")


def as_pandas(rows) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_ghost_risk_auc_meets_depot_rate_baseline(spark, data_dir):
    updates, scans = map(
        as_pandas, read_tables(spark, data_dir, "ingest_raw", "scan_log")
    )
    parcels = updates.sort_values(["updated_at", "id"]).groupby("serial_number").first()
    scan_delay = scans.created_at - scans.serial_number.map(parcels.updated_at)
    parcels["is_ghost"] = ~parcels.index.isin(
        scans.serial_number[scan_delay.between(0 * DAY, 21 * DAY)]
    )
    is_train = parcels.updated_at < GHOST_TRAINING_END
    train = parcels[is_train]
    holdout = parcels[~is_train]

    scored = as_pandas(estimates.predict_ghost_parcels(spark, data_dir))
    risk = scored.set_index("serial_number").ghost_risk
    assert sorted(risk.index) == sorted(holdout.index)
    assert risk.between(0, 1).all()

    eval_parcels = holdout[holdout.updated_at < GHOST_TRAINING_END + 5 * DAY]
    depot_rates = train.groupby("logistics_point_id").is_ghost.mean()
    baseline_scores = eval_parcels.logistics_point_id.map(depot_rates).fillna(
        train.is_ghost.mean()
    )
    baseline_auc = compute_auc(baseline_scores, eval_parcels.is_ghost)
    assert (
        compute_auc(risk[eval_parcels.index], eval_parcels.is_ghost)
        >= baseline_auc
        > 0.6
    )


def test_ghost_risk_ignores_scans_of_scored_parcels(spark, odd_dir):
    updates, scans = read_tables(spark, odd_dir, "ingest_raw", "scan_log")
    scored = ghost_risk(updates, scans, GHOST_TRAINING_END)
    other_scans = scans.join(scored, "serial_number", "left_anti")
    assert other_scans.count() < scans.count()
    rescored = ghost_risk(updates, other_scans, GHOST_TRAINING_END)
    risk_with_scans, risk_without_scans = (
        dict(df.drop("first_seen").collect()) for df in (scored, rescored)
    )
    assert risk_without_scans == pytest.approx(risk_with_scans)


def test_next_depot_accuracy_meets_most_frequent_destination_baseline(spark, data_dir):
    updates = as_pandas(read_table(spark, data_dir, "ingest_raw")).sort_values(
        ["updated_at", "id"]
    )
    is_train = updates.updated_at < MOVE_TRAINING_END

    def extract_moves(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(
            to=rows.groupby("serial_number").logistics_point_id.shift(-1)
        )
        return rows[rows.to.notna() & (rows.to != rows.logistics_point_id)]

    predictions = as_pandas(estimates.predict_next_depot(spark, data_dir)).set_index(
        "update_id"
    )
    assert sorted(predictions.index) == sorted(updates.id[~is_train])
    assert predictions.predicted_point.isin(updates.logistics_point_id[is_train]).all()
    assert (predictions.predicted_point != predictions.logistics_point_id).all()

    eval_moves = extract_moves(updates[~is_train])
    top_destinations = (
        extract_moves(updates[is_train])
        .groupby("logistics_point_id")
        .to.agg(lambda x: x.mode()[0])
    )
    baseline_accuracy = (
        eval_moves.logistics_point_id.map(top_destinations) == eval_moves.to
    ).mean()
    assert (
        (eval_moves.id.map(predictions.predicted_point) == eval_moves.to).mean()
        >= baseline_accuracy
        > 0.1
    )


def test_next_depot_prediction_ignores_future_updates(either_spark, odd_dir):
    updates = read_table(either_spark, odd_dir, "ingest_raw")
    past_updates = updates.where(
        F.col("updated_at") < timestamp_literal(MOVE_TRAINING_END + 2 * DAY)
    )
    past_predictions = collect_rows(predict_next_depot(past_updates, MOVE_TRAINING_END))
    assert past_predictions and past_predictions < collect_rows(
        predict_next_depot(updates, MOVE_TRAINING_END)
    )


@pytest.mark.parametrize("burst", [0, 40_000], ids=["usual", "stuck-scanner"])
def test_port_forecast_outperforms_previous_week_mean(spark, data_dir, burst):
    scan_log = read_table(spark, data_dir, "scan_log")
    scans = as_pandas(scan_log)
    past_scans = scans[scans.created_at < FORECAST_START]
    burst_scans = make_df(
        spark, "scan_log", [(0, "stuck", 7, FORECAST_START - 14 * HOUR)] * burst
    )
    predictions = as_pandas(forecast(scan_log.union(burst_scans), FORECAST_START))
    port_hours = predictions.set_index(["port", "hour_start"]).index
    assert port_hours.is_unique and len(port_hours) == 168 * past_scans.port.nunique()
    assert (predictions.expected_scans >= 0).all()

    counts = scans.groupby(["port", scans.created_at.dt.floor("h")]).size()
    actual = counts.reindex(port_hours, fill_value=0).to_numpy()
    last_week_mean = (
        past_scans[past_scans.created_at >= FORECAST_START - WEEK]
        .groupby("port")
        .size()
        / 168
    )
    baseline_sse = (
        (predictions.port.map(last_week_mean).fillna(0) - actual) ** 2
    ).sum()
    assert ((predictions.expected_scans - actual) ** 2).sum() <= 0.8 * baseline_sse


def test_port_forecast_ignores_future_scans(spark, odd_dir):
    scans = read_table(spark, odd_dir, "scan_log")
    past_scans = scans.where(F.col("created_at") < timestamp_literal(FORECAST_START))
    full_data_forecast, past_only_forecast = (
        {
            (port, hour): value
            for port, hour, value in collect_rows(forecast(df, FORECAST_START))
        }
        for df in (scans, past_scans)
    )
    assert past_only_forecast == pytest.approx(full_data_forecast)


def forecast_weekly_scans(spark, active_hours: dict[int, list]) -> pd.Series:
    rows = [
        (0, "A", port, ts) for port, hours in active_hours.items() for ts in hours
    ] * 500
    predictions = as_pandas(forecast(make_df(spark, "scan_log", rows), FORECAST_START))
    return predictions.groupby("port").expected_scans.sum()


def test_forecast_scales_smoothly_with_active_hours_and_scan_age(spark):
    active_hours = {
        count: [day(10, hour) for hour in range(count)] for count in (1, 4, 5)
    }
    weekly = forecast_weekly_scans(spark, active_hours | {9: [day(-20)]})
    assert weekly[4] / weekly[5] == pytest.approx(4 / 5, rel=0.05)
    assert weekly[1] / weekly[5] == pytest.approx(1 / 5, rel=0.05)
    assert 0 < weekly[9] < weekly[1]


@pytest.mark.parametrize(
    ("size", "backfilled_at"), [(90, None), (20_000, None), (90, day(99))]
)
def test_classifies_outages_surges_and_feed_gaps_and_ignores_low_night_volume(
    spark, size, backfilled_at
):
    rng, rows = np.random.default_rng(1), []
    outage = day(9, 11)
    surge = day(15, 9)
    gap = day(17, 13)
    for depot in (1, 2, 3):
        for ts in (day(0, hour) for hour in range(21 * 24)):
            count = rng.poisson(25 if 6 <= ts.hour < 18 else 0.05)
            count = {(1, outage): 0, (2, surge): size, (depot, gap): 0}.get(
                (depot, ts), count
            )
            rows += [
                (0, 1, f"P{n}", depot, "", ts, backfilled_at or ts)
                for n in range(count)
            ]
    duplicates = [row for row in rows if row[5] == day(4, 12)] * 2
    outlier_days = (-300_000, -30, -9, -2, 24, 60, 300_000) if backfilled_at else ()
    outliers = [
        (0, 1, "P", 1, "", day(offset), backfilled_at) for offset in outlier_days
    ]

    anomalies = detect_volume_anomalies(
        make_df(spark, "ingest_raw", rows + duplicates + outliers)
    )
    expected = [
        (1, "outage", outage, outage + HOUR, 0),
        (2, "surge", surge, surge + HOUR, size),
    ]
    expected += [(depot, "feed_gap", gap, gap + HOUR, 0) for depot in (1, 2, 3)]
    assert_rows(anomalies.drop("expected", "score"), expected)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_depot_parcels,
        estimates.approx_ingest_lag,
        estimates.approx_routable_filter,
        estimates.scan_waiting_curve,
        estimates.predict_ghost_parcels,
        estimates.predict_next_depot,
        estimates.forecast_port_load,
        estimates.depot_volume_anomalies,
    ],
)
def test_empty_tables_produce_no_estimates(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
