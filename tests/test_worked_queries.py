"""Test named queries on small synthetic edge cases against hand-computed results."""

from __future__ import annotations

import pytest

from milepost.catalog import named_queries
from tests.support.comparing import assert_rows
from tests.support.recordings import Report, assign_report_ids, write_recording


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, reports=(), **tables):
        recording = write_recording(
            tmp_path, position_reports=assign_report_ids(reports), **tables
        )
        return named_queries()[name](spark, recording)

    return run_query


def test_hourly_summary_handles_ties_zero_counts_and_nulls(answer):
    reports = [
        Report(vid=2, speed=60),
        Report(vid=3, speed=60, dir=1, lane=4),
        Report(speed=45),
    ]
    reports += [Report(speed=46), Report(time_s=3600, vid=None)]
    expected = [(0, 0, 4, 1, 1, 2, 60), (0, 3600, 1, 0, 0, None, None)]
    assert_rows(answer("hourly_expressway_summary", reports), expected)


def test_rollup_counts_distinct_vehicles_at_every_grain(answer):
    reports = [
        Report(speed=-3),
        Report(time_s=3600, speed=-4, lane=4),
        Report(dir=None),
    ]
    reports += [Report(dir=1, vid=None, speed=None)]
    expected = [
        ("hour", 0, 0, 0, 1, 0, 1, -3),
        ("hour", 0, 0, 3600, 1, 1, 1, -4),
        ("hour", 0, 1, 0, 1, 0, 0, None),
        ("direction", 0, 0, None, 2, 1, 1, -3),
        ("direction", 0, 1, None, 1, 0, 0, None),
        ("expressway", 0, None, None, 3, 1, 1, -3),
        ("network", None, None, None, 3, 1, 1, -3),
    ]
    assert_rows(answer("traffic_rollup", reports), expected)


def test_profile_distinguishes_duplicates_from_resends(answer):
    reports = [
        Report(1),
        Report(1),
        Report(2, speed=100),
        Report(3, vid=None, speed=101),
    ]
    profile = answer("feed_quality_profile", [*reports, Report(4, xway=None)])
    assert_rows(profile, [(0, 0, 4, 1, 1, 1, 1), (0, None, 1, 1, 0, 0, 0)])


def test_order_audit_measures_lag_across_expressways(answer):
    reports = [
        Report(1, time_s=100),
        Report(2, time_s=100),
        Report(5, time_s=99, xway=None),
    ]
    reports += [Report(3, time_s=40, xway=None)] * 2
    assert_rows(
        answer("time_order_audit", reports), [(0, 2, 0, 0, 0), (None, 2, 2, 60, 61)]
    )


def test_report_is_dropped_once_grace_period_expires(answer):
    reports = [Report(time_s=60), Report(time_s=0)]
    reports += [Report(delivery=1, time_s=time) for time in (0, 29, 30, 60)]
    tradeoff = answer("lateness_tradeoff", reports)
    assert tradeoff.count() == 12
    assert_rows(tradeoff.filter("n_lost > 0"), [(30, 0, 6, 3, 2), (30, 30, 6, 2, 1)])


def test_implausible_move_is_classified_by_first_matching_rule(answer):
    positions = [
        (0, 0, 10),
        (45, 1, 90),
        (50, 1, 87),
        (60, 1, 85),
        (70, 1, 87),
        (116, 0, 5),
    ]
    reports = [Report(time_s=time, xway=xway, seg=seg) for time, xway, seg in positions]
    assert_rows(
        answer("implausible_moves", [*reports, Report(vid=2)]), [(1, 4, 1, 1, 1)]
    )


def test_repeat_speeder_requires_two_hours_or_two_expressways(answer):
    reports = [Report(time_s=3599), Report(time_s=3600, speed=70)]
    reports += [
        Report(vid=2),
        Report(vid=2, xway=1),
        Report(vid=3),
        Report(vid=3, time_s=30),
    ]
    expected = [(1, 2, 2, 1, 70, 3570, 3600), (2, 2, 1, 2, 50, 0, 0)]
    assert_rows(answer("repeat_speeders", reports), expected)


def test_sweep_uses_strict_inequality_and_keeps_limits_without_violations(answer):
    reports = [Report(speed=35), Report(speed=36), Report(time_s=30, speed=36)]
    expected = [
        (0, 30, 2, 2, 1),
        (0, 35, 2, 1, 1),
        *((0, n, 2, 0, 0) for n in range(40, 101, 5)),
    ]
    assert_rows(answer("speed_limit_sweep", reports), expected)


def test_percentiles_are_not_interpolated(answer):
    reports = [Report(speed=speed) for speed in [-1, *range(5, 101, 5), 101]]
    assert_rows(
        answer("segment_speed_percentiles", reports), [(0, 0, 47, 0, 20, 50, 85, 95)]
    )


def test_leaders_have_unique_ranks_and_watched_segments_are_deduplicated(answer):
    reports = [
        Report(vid=vid, speed=speed)
        for vid, speed in ((4, 60), (3, 50), (2, 50), (1, 50))
    ]
    watched = [(1, 47), (2, 47), (3, None)]
    leaders = answer(
        "watched_segment_leaders", [*reports, Report(seg=9)], watched_segments=watched
    )
    assert_rows(
        leaders.select("place", "vid", "n_reports"), [(1, 4, 1), (2, 1, 1), (3, 2, 1)]
    )


def test_tied_ramps_share_a_rank(answer):
    exits = [
        (0, 1, 1),
        (0, 1, 2),
        (1, 1, 3),
        (1, 1, 4),
        (0, 2, 5),
        (0, 2, 5),
        (0, 2, 5),
    ]
    reports = [
        Report(lane=4, dir=direction, seg=seg, vid=vid) for direction, seg, vid in exits
    ]
    expected = [(0, 0, 0, 1, 2, 2, 1), (0, 0, 1, 1, 2, 2, 1), (0, 0, 0, 2, 3, 1, 3)]
    assert_rows(answer("exit_ramp_ranking", reports), expected)


def test_trend_fills_zeros_and_has_null_delta_after_missing_window(answer):
    reports = [Report(lane=4), Report(time_s=299, lane=4), Report(time_s=300, xway=1)]
    trend = answer("exit_count_trend", [*reports, Report(time_s=900, lane=4)])
    expected = [(0, 0, 2, None, 2), (0, 300, 0, -2, 2), (0, 900, 1, None, 3)]
    assert_rows(
        trend, [*expected, (1, 0, 0, None, 0), (1, 300, 0, 0, 0), (1, 900, 0, None, 0)]
    )


def test_minute_stats_weight_vehicles_equally(answer):
    reports = [Report(speed=10)] * 3 + [
        Report(vid=2, speed=21),
        Report(vid=3, speed=101),
    ]
    assert_rows(answer("segment_minute_stats", reports), [(0, 0, 47, 0, 4, 2, 15.5)])


def test_lane_change_spans_hour_boundary_but_not_reporting_gap(answer):
    readings = [
        (3555, 1, 50),
        (3600, 2, None),
        (3646, 3, 40),
        (3646, 2, None),
        (3650, 2, None),
    ]
    reports = [
        Report(time_s=time, lane=lane, speed=speed) for time, lane, speed in readings
    ]
    expected = [
        (0, 1, 1, 0, 1.0, 50),
        (3600, 2, 3, 1, 0.75, None),
        (3600, 3, 1, 0, 0.25, 40),
    ]
    assert_rows(answer("lane_usage", reports).drop("xway", "dir"), expected)


def test_flows_count_only_complete_trips(answer):
    reports = [Report(vid=vid, lane=0, seg=3) for vid in (1, 2, 3)]
    reports += [
        Report(vid=vid, lane=4, time_s=t) for vid, t in ((1, 31), (2, 120), (3, 121))
    ]
    assert_rows(
        answer("origin_destination_flows", reports), [(0, 0, 3, 47, 2, 31, 120, 75.5)]
    )


def test_file_can_be_valid_for_one_job_and_invalid_for_another(answer):
    # Synthetic, intentionally malformed lines.
    text_by_id = {
        7: "1,2,3,4,x,0,7",
        5: "1,2,3,4,5,,7",
        3: "1,2,3,4,5,6,7,note",
        9: "1,2,3,4, 5,0,7",
    }
    lines = [(line_id, 0, "a.csv", text) for line_id, text in text_by_id.items()]
    expected = [
        ("exit", 2, 7, False),
        ("speeding", 1, 5, False),
        ("segment", 0, None, True),
    ]
    validation_results = answer("strict_file_check", report_lines=lines)
    assert_rows(validation_results.drop("file_name", "n_lines"), expected)


def test_zone_audit_reports_first_failed_check(answer):
    settings_by_status = {
        "active": (45, 30, 45, 60),
        "duplicate": (45, 30, 45, 60),
        "catches_nobody": (50, 30, 47, 47),
        "no_traffic": (45, 30, 48, 60),
        "reversed_range": (45, 30, 60, 45),
        "window_not_positive": (45, 0, 60, 45),
        "missing_setting": (None, 0, 45, 60),
    }
    zones = [
        (zone_id, *settings)
        for zone_id, settings in enumerate(settings_by_status.values())
    ]
    audit = answer("speed_zone_audit", [Report()], speed_zones=zones)
    assert_rows(audit.select("zone_id", "status"), list(enumerate(settings_by_status)))


def test_report_falls_in_five_sliding_windows_regardless_of_lateness(answer):
    reports = [Report(time_s=60, speed=21), Report(delivery=1, time_s=59, speed=10)]
    speeds = answer(
        "stream_sliding_speeds", reports, watched_segments=[(1, 47), (2, 47)]
    )
    expected = [
        (-240, 1, 10),
        *((start, 2, 15) for start in range(-180, 1, 60)),
        (60, 1, 21),
    ]
    assert_rows(speeds.drop("xway", "dir", "seg"), expected)


def test_compliance_counts_individual_readings_in_every_zone(answer):
    reports = [
        Report(speed=50),
        Report(delivery=1, speed=51, seg=48),
        Report(dir=1, speed=99),
    ]
    zones = [
        (1, 50, 30, 47, 48),
        (2, 49, 7, 40, 47),
        (3, 1, 0, 0, 99),
        (4, 1, 30, 48, 47),
    ]
    totals = answer("stream_zone_compliance", reports, speed_zones=zones)
    assert_rows(totals, [(1, 0, 0, 2, 1, 51), (2, 0, 0, 1, 1, 50)])


def test_report_is_late_only_once_its_window_has_ended(answer):
    reports = [Report(1, time_s=30, xway=5), Report(2, time_s=900, seg=61)]
    reports += [Report(3, delivery=1, time_s=29)] * 2 + [
        Report(4, delivery=1, time_s=30)
    ]
    assert_rows(answer("stream_late_reports", reports), [(3, 1, 0, 1, 29, 30, 30)])
