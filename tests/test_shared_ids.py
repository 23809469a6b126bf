"""Brute-force checks of track invariants after separating shared vehicle IDs."""

from __future__ import annotations

import random

import pytest

from milepost.plans.journeys import shared_ids
from milepost.plans.journeys.shared_ids import separate_shared_ids, assign_track_ids
from tests.support.comparing import assert_rows
from tests.support.recordings import (
    Report,
    read_reports,
    make_reports_df,
    write_recording,
)

VEHICLE_CARRIAGEWAY_KEYS = ["vid", "xway", "dir"]
POSITION_REPORT_KEYS = [*VEHICLE_CARRIAGEWAY_KEYS, "time_s", "seg"]


def assert_valid_trajectories(reports):
    assert reports.report_id.is_unique
    assert (
        reports.groupby("track_id").report_id.transform("min") == reports.track_id
    ).all()
    assert (reports.groupby(POSITION_REPORT_KEYS).track_id.nunique() == 1).all()
    observations = reports.drop_duplicates(POSITION_REPORT_KEYS).sort_values("time_s")
    signed_position = observations.seg.astype("int64") * (1 - 2 * observations.dir)
    tracks = observations.assign(at=signed_position).groupby("track_id")
    assert (tracks[VEHICLE_CARRIAGEWAY_KEYS].nunique() == 1).all(axis=None)
    deltas = tracks[["time_s", "at"]].diff().dropna()
    assert deltas.time_s.between(1, 90).all() and deltas["at"].between(0, 3).all()
    endpoint_pairs = tracks.last().merge(tracks.first(), on=VEHICLE_CARRIAGEWAY_KEYS)
    assert endpoint_pairs.query(
        "1 <= time_s_y - time_s_x <= 90 and 0 <= at_y - at_x <= 3"
    ).empty


@pytest.mark.parametrize("kind", ["awkward", "ordinary"])
def test_recording_tracks_satisfy_invariants(spark, request, kind):
    recording = request.getfixturevalue(f"{kind}_recording")
    reports = separate_shared_ids(spark, recording).toPandas()
    expected = read_reports(recording, *POSITION_REPORT_KEYS).query("0 <= dir <= 1")[
        ["report_id", *POSITION_REPORT_KEYS]
    ]
    assert len(reports) == len(expected.drop_duplicates().merge(reports))
    assert len(reports) == expected.report_id.nunique()
    assert_valid_trajectories(reports)


def test_tracks_satisfy_invariants_at_shared_grid_corners(spark):
    rng = random.Random(4)
    corners = [(2048 * i, 128 * j) for i in range(-2, 2) for j in range(-2, 2)]
    reports = [
        Report(
            time_s=t + rng.randint(-70, 70),
            seg=seg + rng.randint(-3, 3),
            vid=n % 9,
            dir=n % 2,
        )
        for t, seg in corners
        for n in range(90)
    ]
    assert_valid_trajectories(
        assign_track_ids(make_reports_df(spark, reports)).toPandas()
    )


def test_vehicles_sharing_an_id_keep_separate_tracks_across_hours(spark):
    reports = [Report(time_s=15 * n, seg=n // 8 + 50 * (n % 2)) for n in range(1000)]
    tracks = assign_track_ids(make_reports_df(spark, reports)).select(
        "report_id", "track_id"
    )
    assert_rows(tracks, [(n + 1, n % 2 + 1) for n in range(1000)])


def test_duplicates_and_resends_get_track_ids_without_rejoining_input(spark, tmp_path):
    time_by_report_id = {7: 0, 9: 0, 5: 30, 3: 30, 8: 60, 6: 60, 4: 200, 2: 200}
    reports = [
        Report(report_id, time_s=time_s)
        for report_id, time_s in time_by_report_id.items()
    ]
    distant_report = Report(1, time_s=45, seg=90)
    recording = write_recording(
        tmp_path, position_reports=[*reports, distant_report, *reports]
    )
    tracks = separate_shared_ids(spark, recording).select("report_id", "track_id")
    assert_rows(tracks, [(1, 1), (2, 2), (4, 2), *((n, 3) for n in (3, 5, 6, 7, 8, 9))])
    assert not any("position_reports" in file for file in tracks.inputFiles())


def test_heavily_repeated_observations_are_deduplicated_before_tiling(
    spark, monkeypatch
):
    original_in_fragments = shared_ids._in_fragments
    input_counts = []

    def record_input_count(reports):
        input_counts.append(reports.count())
        return original_in_fragments(reports)

    monkeypatch.setattr(shared_ids, "_in_fragments", record_input_count)
    resent_ids = range(10, 20_010)
    reports = [Report(4, time_s=0), Report(1, time_s=15, seg=90), Report(3, time_s=90)]
    reports += [Report(n, time_s=30) for n in resent_ids] + [
        Report(2, time_s=60)
    ] * 20_000
    tracks = assign_track_ids(make_reports_df(spark, reports)).select(
        "report_id", "track_id"
    )
    assert_rows(tracks, [(1, 1), *((n, 2) for n in (2, 3, 4, *resent_ids))])
    assert input_counts == [5]
