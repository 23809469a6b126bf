"""Test that models match or beat baselines on held-out data, without target leakage."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from milepost.models import anomalies, exits, speeders, speeds, styles
from milepost.models.training import TRAIN_BEFORE
from milepost.sources.tables import position_reports
from tests.support.comparing import assert_rows
from tests.support.recordings import Report, read_reports, make_reports_df

TRAVEL_LANE_FILTER = "1 <= lane <= 3 and 0 <= speed <= 100"


@pytest.fixture(params=["ordinary", "large"])
def recording(request):
    return request.getfixturevalue(f"{request.param}_recording")


def error(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def join_with_expected(result_df, expected, keys):
    """Join a result to the expected rows, asserting a one-to-one match with no nulls."""
    joined = expected.merge(result_df.toPandas(), "outer", keys, validate="1:1")
    assert len(joined) > 0 and not joined.isna().any(axis=None)
    return joined


def checked_speed_forecast(spark, recording):
    reports = read_reports(recording, "time_s", "xway", "dir", "seg").query(
        TRAVEL_LANE_FILTER
    )
    keys = ["xway", "dir", "seg", "window_start"]
    windowed = reports.assign(window_start=reports.time_s // 300 * 300)
    samples = windowed.groupby(keys).speed.mean().reset_index()
    is_train = samples.window_start < TRAIN_BEFORE
    samples["usual"] = samples.speed[is_train].mean()
    samples["latest"] = samples.groupby(keys[:3]).speed.shift().fillna(samples.usual)
    joined = join_with_expected(
        speeds.forecast_segment_speeds(spark, recording), samples[~is_train], keys
    )
    np.testing.assert_allclose(joined.actual_speed, joined.speed)
    assert joined.predicted_speed.between(0, 100).all()
    return joined


def checked_exit_forecast(spark, recording):
    reports = read_reports(recording, "time_s", "xway")
    keys = ["xway", "window_start"]
    windowed = reports.assign(
        window_start=reports.time_s // 900 * 900, n=reports.lane == 4
    )
    samples = (
        windowed.groupby(keys)
        .n.sum()
        .unstack(fill_value=0)
        .stack()
        .reset_index(name="n")
    )
    is_train = samples.window_start < TRAIN_BEFORE
    samples["usual"] = samples.n.where(is_train).groupby(samples.xway).transform("mean")
    samples["latest"] = samples.groupby("xway").n.shift()
    joined = join_with_expected(
        exits.forecast_exit_counts(spark, recording), samples[~is_train], keys
    )
    assert (joined.actual_exits == joined.n).all() and (
        joined.predicted_exits >= 0
    ).all()
    return joined


def checked_speeder_prediction(spark, recording):
    reports = read_reports(recording, "time_s", "vid", "speed", "xway").query(
        "dir == 0"
    )
    keys = ["xway", "vid", "hour_start"]
    in_zone = reports.assign(hour_start=reports.time_s // 3600 * 3600).query(
        "45 <= seg <= 60"
    )
    visits = in_zone.groupby(keys).agg(began=("time_s", "min"), pace=("speed", "mean"))
    pairs = visits.reset_index().merge(
        reports.query("35 <= seg <= 44"), on=["xway", "vid"]
    )
    holdout = pairs.query(
        f"1 <= began - time_s <= 900 and hour_start >= {TRAIN_BEFORE}"
    )
    samples = holdout.groupby([*keys, "pace"]).speed.mean().reset_index(name="approach")
    joined = join_with_expected(
        speeders.predict_zone_speeding(spark, recording), samples, keys
    )
    assert (
        joined.sped == (joined.pace >= 46)
    ).all() and joined.speeding_probability.between(0, 1).all()
    return joined


def checked_styles(spark, recording):
    reports = read_reports(recording, "vid").query(TRAVEL_LANE_FILTER)
    groups = reports.assign(fast=reports.lane == 1).groupby("vid")
    features = pd.DataFrame(
        {
            "pace": groups.speed.mean(),
            "spread": groups.speed.std(0),
            "share": groups.fast.mean(),
        }
    )
    expected = features[groups.size() >= 10].reset_index()
    joined = join_with_expected(
        styles.cluster_driving_styles(spark, recording), expected, ["vid"]
    )
    actual = joined[["mean_speed", "speed_stddev", "fast_lane_share"]]
    np.testing.assert_allclose(actual, joined[features.columns], atol=1e-9)
    return joined


@pytest.mark.parametrize(
    "check",
    [
        checked_speed_forecast,
        checked_exit_forecast,
        checked_speeder_prediction,
        checked_styles,
    ],
)
def test_samples_and_labels_are_exact_on_edge_case_input(
    spark, awkward_recording, check
):
    check(spark, awkward_recording)


def test_speed_forecast_beats_mean_and_last_value_baselines(spark, recording):
    samples = checked_speed_forecast(spark, recording)
    baseline_rmse = min(
        error(samples.speed, samples.usual), error(samples.speed, samples.latest)
    )
    assert error(samples.speed, samples.predicted_speed) <= baseline_rmse


def test_exit_forecast_beats_mean_and_last_value_baselines(spark, recording):
    samples = checked_exit_forecast(spark, recording)
    baseline_rmse = min(
        error(samples.n, samples.usual), error(samples.n, samples.latest)
    )
    assert error(samples.n, samples.predicted_exits) <= baseline_rmse


def test_speeder_prediction_auc_is_comparable_to_approach_speed_baseline(
    spark, recording
):
    visits = checked_speeder_prediction(spark, recording)
    baseline_auc = compute_roc_auc(visits.sped, visits.approach)
    assert (
        compute_roc_auc(visits.sped, visits.speeding_probability) >= baseline_auc - 0.02
    )


@pytest.mark.parametrize("forecast", [speeds.forecast_speeds, exits.forecast_exits])
def test_forecast_ignores_target_and_future_windows(
    spark, ordinary_recording, forecast
):
    reports = position_reports(spark, ordinary_recording)
    is_future = col("time_s") >= 12_600
    perturbed = reports.where(~is_future | (col("seg") % 2 == 0)).withColumn(
        "speed", when(is_future, 7).otherwise(col("speed"))
    )
    results = [
        forecast(df).where("window_start = 12600").toPandas()
        for df in (reports, perturbed)
    ]
    *keys, _, prediction_col = results[0].columns
    joined = pd.merge(*results, on=keys)
    assert len(joined) > 20
    np.testing.assert_allclose(
        joined[f"{prediction_col}_x"], joined[f"{prediction_col}_y"], atol=1e-6
    )


def test_speeder_prediction_ignores_speeds_in_the_zone(spark, ordinary_recording):
    reports = position_reports(spark, ordinary_recording)
    in_scored_visit = (col("time_s") >= TRAIN_BEFORE) & (col("seg") >= 45)
    perturbed = reports.withColumn(
        "speed", col("speed") * when(in_scored_visit, 0).otherwise(1)
    )
    results = [speeders.predict_speeders(df).toPandas() for df in (reports, perturbed)]
    joined = pd.merge(*results, "outer", ["xway", "vid", "hour_start"])
    np.testing.assert_allclose(
        joined.speeding_probability_x, joined.speeding_probability_y, atol=1e-6
    )


def test_single_class_training_predicts_that_class(spark):
    visits = [
        Report(time_s=t + seg, seg=seg, speed=80)
        for t in (0, 10_800)
        for seg in (44, 45)
    ]
    assert_rows(
        speeders.predict_speeders(make_reports_df(spark, visits)),
        [(0, 1, 10_800, True, 1)],
    )


def assert_style_clusters_are_compact(vehicles):
    vehicles = vehicles.sort_values(["mean_speed", "vid"], ignore_index=True)
    features = vehicles[["mean_speed", "speed_stddev", "fast_lane_share"]]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(vehicles["style"]).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == vehicles["style"]).mean() >= 0.95
    assert (
        compute_inertia(vehicles["style"])
        <= compute_inertia(vehicles.index * 4 // len(vehicles)) + 1e-9
    )


def test_style_clusters_are_at_least_as_compact_as_speed_quartiles(spark, recording):
    assert_style_clusters_are_compact(checked_styles(spark, recording))


def test_style_clusters_are_compact_when_only_mean_speed_varies(spark):
    reports = [
        Report(vid=speed, speed=speed) for speed in range(100) for _ in range(10)
    ]
    assert_style_clusters_are_compact(
        styles.group_by_style(make_reports_df(spark, reports)).toPandas()
    )


def test_flags_injected_jam_surge_and_closure_but_not_rush_hour(spark):
    rng = random.Random(3)
    reports = []
    for seg in range(20):
        for window in range(30):
            volume = {(15, 5): 60, (7, 26): 0}.get(
                (seg, window), 24 if window >= 24 else 8
            )
            base_speed = 10 if seg == 3 and window in (10, 11) else 60
            reports += [
                Report(
                    time_s=window * 300,
                    vid=vid,
                    seg=seg,
                    speed=base_speed + rng.randint(-8, 8),
                )
                for vid in range(volume)
            ]
    traffic = anomalies.aggregate_segment_traffic(make_reports_df(spark, reports))
    flagged = anomalies.detect_anomalies(traffic, anomalies.fit_baselines(traffic))
    periods = flagged.select("seg", "kind", "start_time", "end_time")
    expected = [
        (3, "slow", 3000, 3600),
        (15, "busy", 1500, 1800),
        (7, "quiet", 7800, 8100),
    ]
    assert_rows(periods, expected)


def test_future_report_on_new_expressway_does_not_affect_earlier_forecasts(
    spark, ordinary_recording
):
    reports = position_reports(spark, ordinary_recording)
    extended = reports.union(make_reports_df(spark, [Report(time_s=14_000, xway=999)]))
    predicate = "window_start = 10800 AND xway != 999"
    results = [
        exits.forecast_exits(df).where(predicate).toPandas()
        for df in (reports, extended)
    ]
    joined = pd.merge(*results, "outer", "xway")
    np.testing.assert_allclose(
        joined.predicted_exits_x, joined.predicted_exits_y, atol=1e-6
    )


def test_style_clusters_are_compact_when_stddev_differs_only_by_rounding(spark):
    reports = [
        Report(vid=speed, speed=speed + (n == 0))
        for speed in range(100)
        for n in range(10)
    ]
    vehicles = styles.group_by_style(make_reports_df(spark, reports)).toPandas()
    assert set(vehicles.speed_stddev) == {0.3}
    assert_style_clusters_are_compact(vehicles.assign(speed_stddev=0.0))


def test_flags_ongoing_and_full_period_closures(spark):
    baseline_reports = [
        Report(time_s=window * 300, vid=vid, seg=seg)
        for seg in range(20)
        for window in range(30)
        for vid in range(8)
    ]
    baselines = anomalies.fit_baselines(
        anomalies.aggregate_segment_traffic(make_reports_df(spark, baseline_reports))
    )
    reports = [
        r
        for r in baseline_reports
        if r.seg != 9 and not (r.seg == 7 and r.time_s >= 6600)
    ]
    traffic = anomalies.aggregate_segment_traffic(make_reports_df(spark, reports))
    flagged = anomalies.detect_anomalies(traffic, baselines)
    periods = flagged.select("seg", "kind", "start_time", "end_time")
    assert_rows(periods, [(7, "quiet", 6600, 9000), (9, "quiet", 0, 9000)])
