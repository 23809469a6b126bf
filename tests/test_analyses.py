"""Edge-case tests for the batch analyses, using small inputs and hand-computed results."""

from __future__ import annotations

import random

import pytest

from milepost.jobs.repair import recover_reports
from milepost.plans.enforcement import (
    corrections,
    distributions,
    offences,
    passages,
    zones,
)
from milepost.plans.incidents import blockages, congestion
from milepost.plans.journeys import corridor, leaving, trips
from milepost.plans.quality import readings, senders, timing
from milepost.plans.tolling import tolls
from milepost.plans.traffic import exits, occupancy
from milepost.sources.tables import SPEED_ZONES_SCHEMA
from tests.support.comparing import assert_rows
from tests.support.recordings import Report, frame, make_reports_df


def standing(vids, seg, times=(0, 30)):
    return [
        Report(vid=vid, seg=seg, time_s=time, speed=0) for vid in vids for time in times
    ]


def test_streak_ends_at_missing_or_non_speeding_window(spark):
    speeds = {-30: 50, 0: 70, 30: 45, 60: 46, 120: 46}
    reports = make_reports_df(
        spark, [Report(time_s=t, speed=s) for t, s in speeds.items()]
    )
    expected = [(0, 1, -30, 30, 2, 70), (0, 1, 60, 90, 1, 46), (0, 1, 120, 150, 1, 46)]
    assert_rows(offences.find_streaks(reports), expected)


def test_exit_match_has_inclusive_bounds_and_breaks_ties_by_lowest_id(spark):
    speeding = [Report(time_s=time) for time in (-1, 0, 1800, 1830)]
    exit_reports = [
        Report(90, time_s=1800, lane=4, seg=70),
        Report(80, time_s=1800, lane=4, seg=71),
    ]
    matched = offences.match_offences_to_exits(
        make_reports_df(spark, speeding + exit_reports)
    )
    expected = [(-1, None), (0, 71), (1800, 71), (1830, None)]
    assert_rows(matched.select("first_time", "exit_seg"), expected)


def test_passage_spans_last_start_segment_report_to_first_end_segment_report(spark):
    positions = [(0, 45), (30, 45), (400, 52), (870, 60), (900, 60)]
    reports = make_reports_df(
        spark, [Report(time_s=time, seg=seg) for time, seg in positions]
    )
    assert_rows(passages.compute_passage_times(reports), [(0, 1, 30, 870, 840, 60)])


def test_logs_invalid_zones_and_applies_valid_zones(spark, caplog):
    settings = [(1, 45, 30, 47, 47), (2, 45, 0, 47, 47), (3, None, 30, 47, 47)]
    speeders = zones.list_speeders_by_zone(
        make_reports_df(spark, [Report()]), frame(spark, settings, SPEED_ZONES_SCHEMA)
    )
    assert_rows(speeders, [(1, 0, 0, 0, 1, "[ 1 ]")])
    assert "zone 2 refused: window_not_positive" in caplog.text
    assert "zone 3 refused: missing_setting" in caplog.text


def test_outlier_deviates_from_peers_by_more_than_margin(spark):
    speeds = [(1, 50), (1, 50), (1, 70), (2, 50), (2, 50), (2, 71), (3, 0), (3, 99)]
    reports = [
        Report(vid=vid, seg=seg, speed=speed) for vid, (seg, speed) in enumerate(speeds)
    ]
    outliers = distributions.find_speed_outliers(make_reports_df(spark, reports))
    assert_rows(outliers, [(0, 0, 2, 0, 5, 71, 2, 50.0)])


def test_speed_interpolation_uses_only_neighbours_within_max_gap(spark):
    speeds = [(0, 40), (30, None), (120, 80), (240, None), (241, None)]
    reports = make_reports_df(
        spark, [Report(time_s=time, speed=speed) for time, speed in speeds]
    )
    filled = readings.interpolate_speeds(reports).select(
        "time_s", "n_neighbours", "filled_speed"
    )
    assert_rows(filled, [(30, 2, 50.0), (240, 1, 80.0), (241, 0, None)])


def test_outage_requires_gap_longer_than_two_minutes(spark):
    reports = make_reports_df(
        spark, [Report(time_s=time) for time in (241, -120, 0, 120)]
    )
    assert_rows(timing.find_outages(reports), [(0, 120, 241, 121)])


def test_loss_estimate_uses_per_vehicle_reporting_interval(spark):
    times = {1: (0, 30, 60, 151, 900), 2: (0, 10, 20, 50)}
    reports = [Report(vid=vid, time_s=time) for vid in times for time in times[vid]]
    assert_rows(
        senders.estimate_losses(make_reports_df(spark, reports)), [(0, 6, 4, 0.4)]
    )


def test_detects_speedometer_reporting_half_the_actual_speed(spark):
    reports = [
        Report(vid=vid, speed=speed, dir=1, time_s=time, seg=99 - time // 60)
        for vid, speed in ((1, 60), (2, 30))
        for time in range(0, 901, 30)
    ]
    assert_rows(
        senders.check_speedometers(make_reports_df(spark, reports)),
        [(0, 2, 900, 30, 60)],
    )


def test_peak_hour_can_cross_hour_boundary(spark):
    reports = make_reports_df(
        spark, [Report(time_s=time, lane=4) for time in (3500, 3700, 9000)]
    )
    assert_rows(exits.find_peak_exit_hours(reports), [(0, 120, 2, 1)])


def test_occupancy_counts_distinct_vehicles_over_half_open_intervals(spark):
    observations = [(1, 10), (1, 40), (2, 100), (3, 159)]
    reports = make_reports_df(
        spark, [Report(vid=vid, time_s=time) for vid, time in observations]
    )
    assert_rows(occupancy.find_peak_occupancy(reports), [(0, 2, 159, 210)])


def test_trips_split_on_exits_direction_changes_and_gaps(spark):
    track = [(0, 0, 0), (120, 4, 0), (130, 4, 0), (140, 1, 0), (150, 1, 1), (271, 1, 1)]
    reports = [
        Report(time_s=time, lane=lane, dir=direction) for time, lane, direction in track
    ]
    result = trips.rebuild_trips(make_reports_df(spark, reports))
    expected = [
        (1, 0, 3, True),
        (2, 140, 1, False),
        (3, 150, 1, False),
        (4, 271, 1, False),
    ]
    assert_rows(result.select("trip_no", "start_time", "n_reports", "exited"), expected)


def test_travel_time_uses_segment_speed_at_arrival_time(spark):
    observations = [(0, 45, 0), (0, 46, 100), (720, 46, 60)]
    reports = [
        Report(time_s=time, seg=seg, speed=speed) for time, seg, speed in observations
    ]
    expected = [(0, 0, 720 + 60 + 14 * 80, 14), (0, 600, 60 + 15 * 80, 15)]
    assert_rows(
        corridor.estimate_travel_times(make_reports_df(spark, reports)), expected
    )


def test_exit_probability_accumulates_over_reports(spark):
    reports = [
        Report(time_s=time, lane=lane) for time, lane in ((0, 3), (30, 3), (60, 4))
    ]
    probabilities = leaving.estimate_exit_probabilities(
        make_reports_df(spark, reports), within_reports=12
    )
    assert_rows(probabilities, [(0, 0, 47, 3, 2, 1 - 0.5**12), (0, 0, 47, 4, 0, 1.0)])


def test_warns_upstream_vehicles_in_minute_after_blockage(spark):
    moving = [Report(vid=seg, seg=seg, time_s=60) for seg in (45, 46, 50, 51)]
    reports = make_reports_df(spark, standing([1, 2], 50) + standing([3], 52) + moving)
    assert_rows(blockages.find_blocked_lanes(reports), [(0, 0, 50, 2, 0, 60, 2)])
    expected_warnings = [(0, 0, 46, 60, 4, 50), (0, 0, 50, 60, 0, 50)]
    assert_rows(blockages.find_blockage_warnings(reports), expected_warnings)


def test_jam_connects_diagonally_adjacent_cells(spark):
    slow_cells = [(0, 12), (300, 11), (600, 10), (600, 13)]
    reports = make_reports_df(
        spark, [Report(time_s=time, seg=seg, speed=29) for time, seg in slow_cells]
    )
    expected = [(0, 0, 0, 12, 900, 10, 12, 3, 3), (0, 0, 600, 13, 900, 13, 13, 1, 1)]
    assert_rows(congestion.find_jams(reports), expected)


def test_toll_is_charged_once_on_entry_and_waived_upstream_of_accident(spark):
    congested = [
        Report(vid=seg + n, seg=seg, speed=10) for seg in (10, 48) for n in range(5)
    ]
    entering = [Report(vid=99, seg=10, time_s=time) for time in (60, 90)]
    exiting = [Report(vid=98, seg=10, time_s=60, lane=4)]
    reports = make_reports_df(
        spark, congested + standing([1, 2], 50) + entering + exiting
    )
    prices = tolls.price_segments(reports)
    assert_rows(prices, [(0, 0, 10, 60, 5, 10.0, 8)])
    assert_rows(tolls.bill_vehicles(reports, prices), [(0, 99, 1, 8, False)])


def test_repair_recovers_only_unambiguous_lines(spark):
    # Synthetic, deliberately malformed lines.
    recoverable = ["1;2;3;4;5;6;7", ' 1,"2",3.00,\N{FULLWIDTH DIGIT FOUR},5,6,7 ']
    unrecoverable = [
        "1,2,3.5,4,5,6,7",
        "1,2,,4,5,6,7",
        "1;2;3,5;4;5;6;7",
        '1,2,"3,4,5,6,7',
    ]
    unrecoverable += ["1 2,3,4,5,6,7,8", "1,2,3,4,5,6"]
    recovered = recover_reports(
        frame(spark, [(line,) for line in recoverable + unrecoverable], "line string")
    )
    assert_rows(recovered.drop("event_ts"), [(1, 2, 3, 4, 5, 6, 7)] * 2)


def generate_hot_key_reports(rng):
    times = (rng.randrange(20_000) for _ in range(4000))
    return [Report(vid=0, time_s=time, seg=rng.randrange(100)) for time in times]


def test_billing_ignores_position_outliers_and_flags_shared_ids(spark):
    def make_trip(vid, *segments):
        return [
            Report(vid=vid, seg=seg, time_s=5 * n) for n, seg in enumerate(segments)
        ]

    reports = (
        make_trip(1, 10, 77, 10, 10)
        + make_trip(2, 10, 77, 11, 11)
        + make_trip(3, *[10, 50] * 4)
    )
    price_rows = [(0, 0, seg, 0, 8) for seg in (10, 11, 77)]
    prices = frame(
        spark,
        price_rows,
        "xway bigint, dir int, seg int, minute_start bigint, toll bigint",
    )
    expected = [(0, 1, 1, 8, False), (0, 2, 2, 16, False), (0, 3, 1, 8, True)]
    assert_rows(tolls.bill_vehicles(make_reports_df(spark, reports), prices), expected)


@pytest.mark.parametrize("flooded", [False, True])
def test_loss_estimate_matches_injected_loss_rate(spark, flooded):
    received = [
        Report(vid=v, time_s=30 * n)
        for v in range(1, 6)
        for n in range(101)
        if n % 10 != 5
    ]
    reports = make_reports_df(
        spark, received + generate_hot_key_reports(random.Random(1)) * flooded
    )
    assert_rows(senders.estimate_losses(reports), [(0, 450, 50, 0.1)])


def test_shared_id_is_not_flagged_as_faulty_speedometer(spark):
    faulty = [Report(time_s=30 * n) for n in range(31)]
    reports = make_reports_df(
        spark, faulty + generate_hot_key_reports(random.Random(2))
    )
    assert_rows(
        senders.check_speedometers(reports, min_seconds=300), [(0, 1, 900, 50.0, 0.0)]
    )


def test_late_reports_withdraw_add_and_revise_offences(spark):
    on_time = [Report(vid=vid, speed=60) for vid in (1, 2, 3, 4)] + [
        Report(vid=9, time_s=30)
    ]
    late = [Report(vid=1, speed=45), Report(vid=2, speed=70), Report(vid=3, seg=61)]
    late += [Report(vid=4, speed=60), Report(vid=5), Report(vid=6, time_s=59)]
    reports = make_reports_df(
        spark, on_time + [report._replace(delivery=1) for report in late]
    )
    expected = [
        (1, 60, 45, "withdraw"),
        (2, 60, 70, "revise"),
        (3, 60, None, "withdraw"),
    ]
    result = corrections.reconcile_offences(reports).drop("window_start", "xway")
    assert_rows(result, [*expected, (5, None, 50, "add")])
