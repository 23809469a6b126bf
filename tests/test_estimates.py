"""Tests that sketches and samples stay within their stated error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from milepost.plans.estimates import sampling, sketches
from milepost.sources.tables import position_reports
from tests.support.comparing import assert_rows
from tests.support.recordings import read_reports


@pytest.fixture(params=["awkward", "large"])
def recording(request):
    return request.getfixturevalue(f"{request.param}_recording")


def read_hourly_reports(recording):
    reports = read_reports(recording, "time_s", "vid", "xway")
    return reports.assign(hour_start=reports.time_s // 3600 * 3600)


def test_approx_distinct_vehicles_is_within_five_percent(spark, recording):
    reports = read_hourly_reports(recording)
    rollup_cols = [[], ["xway"], ["hour_start"], ["xway", "hour_start"]]
    expanded = pd.concat(
        reports.assign(**dict.fromkeys(cols, np.nan)) for cols in rollup_cols
    )
    groups = expanded.groupby(["xway", "hour_start"], dropna=False).vid
    exact = groups.agg(n_exact="size", vehicles="nunique").reset_index()
    estimates = sketches.approx_distinct_vehicles(spark, recording).toPandas()
    joined = exact.merge(estimates, "outer", ["xway", "hour_start"], validate="1:1")
    assert (joined.n_reports == joined.n_exact).all()
    assert (
        abs(joined.approx_vehicles - joined.vehicles)
        <= np.maximum(2, joined.vehicles / 20)
    ).all()


def test_sketches_from_separate_runs_are_mergeable(spark, ordinary_recording, tmp_path):
    reports_df = position_reports(spark, ordinary_recording)
    first_df = sketches.store_vehicle_sketches(
        reports_df.where("delivery < 3"), str(tmp_path / "a")
    )
    second_df = sketches.store_vehicle_sketches(
        reports_df.where("delivery >= 3"), str(tmp_path / "b")
    )
    network_row = (
        sketches.estimate_distinct_vehicles(first_df.union(second_df))
        .where("grain = 'network'")
        .first()
    )
    exact_count = (
        reports_df.dropna(subset=["time_s", "vid", "xway"])
        .select("vid")
        .distinct()
        .count()
    )
    assert network_row.approx_vehicles == pytest.approx(exact_count, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, recording):
    valid_reports = read_hourly_reports(recording).query("0 <= speed <= 100")
    averages = (
        valid_reports.groupby(["xway", "vid", "hour_start"]).speed.mean().reset_index()
    )
    estimates = sketches.approx_vehicle_speed_quantiles(spark, recording).collect()
    assert len(estimates) == 4 * (averages.xway.nunique() + 1)
    for xway, pct, n_values, estimate in estimates:
        speeds = (
            averages.speed if xway is None else averages.speed[averages.xway == xway]
        )
        assert n_values == len(speeds) and (speeds == estimate).any()
        assert (speeds <= estimate).mean() * 100 >= pct - 0.5
        assert (speeds < estimate).mean() * 100 <= pct + 0.5


def assert_heavy_hitters_found(reports_df):
    exact = reports_df.select("vid").dropna().toPandas().vid.value_counts()
    hitters = sketches.find_heavy_hitters(reports_df).toPandas().set_index("vid")
    frequencies = exact / exact.sum()
    assert set(frequencies.index[frequencies >= 0.005]) <= set(hitters.index)
    assert (frequencies[hitters.index] >= 0.004).all()
    assert (
        abs(hitters.approx_reports - exact[hitters.index]) <= exact.sum() / 1000
    ).all()
    assert (hitters.total_reports == exact.sum()).all()


def test_finds_heavy_hitters(spark, recording):
    assert_heavy_hitters_found(position_reports(spark, recording))


@pytest.mark.parametrize("heavy", ["id % 200 = 0", "id < 5000", "id >= 995000"])
def test_finds_heavy_hitter_in_high_cardinality_input_in_any_order(
    spark, monkeypatch, heavy
):
    monkeypatch.setattr(sketches, "FREQUENCY_SHARDS", 1)
    is_near_threshold = col("id").between(500_000, 503_900)
    vid = when(expr(heavy), -1).when(is_near_threshold, -2).otherwise(col("id"))
    assert_heavy_hitters_found(spark.range(1_000_000).select(vid.alias("vid")))


def test_sample_keeps_all_rows_per_vehicle_and_is_stable_as_input_grows(
    spark, ordinary_recording
):
    reports_df = position_reports(spark, ordinary_recording)
    sample_df = sampling.draw_vehicles(reports_df)
    sampled_vids = pd.unique(sample_df.toPandas().vid).tolist()
    assert_rows(sample_df, reports_df.where(col("vid").isin(sampled_vids)).collect())
    subset_sample_df = sampling.draw_vehicles(
        reports_df.where("delivery < 4").repartition(5)
    )
    assert_rows(subset_sample_df, sample_df.where("delivery < 4").collect())


@pytest.mark.parametrize("stride", [1, 10, 2**32])
def test_sampling_rate_is_ten_percent_regardless_of_id_stride(spark, stride):
    vehicles_df = spark.range(40_000).select((col("id") * stride).alias("vid"))
    assert abs(sampling.draw_vehicles(vehicles_df).count() - 4000) <= 1 + 1.5 * 200
