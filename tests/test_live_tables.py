"""Tests that live tables are correct regardless of batch boundaries, replays and arrival order."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from milepost.catalog import get_reference_sql
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.numbers import hash_bucket
from milepost.operators import joins
from milepost.sources import revisable
from milepost.sources.replay import write_report_deliveries
from milepost.sources.stored import AppendTable
from milepost.sources.tables import (
    SPEED_ZONES_SCHEMA,
    WATCHED_SEGMENTS_SCHEMA,
    position_reports,
    speed_zones,
    watched_segments,
)
from milepost.streaming import breakdowns, loading, ramps, stragglers, totals, vehicles
from milepost.streaming.feed import Feed
from milepost.streaming.ownership import MixedRunsError
from tests.support.comparing import assert_rows, assert_same_table, run_sql
from tests.support.failures import Crash, crashing
from tests.support.files import rows_written
from tests.support.reading import rows_read
from tests.support.recordings import Report, frame, assign_report_ids, make_reports_df
from tests.support.worked_example import write_lines

# Maps each query to its job and the config tables that the job requires.
ORDER_INDEPENDENT_JOBS = {
    loading.stream_dedup_reports: (loading.keep_distinct_reports,),
    totals.stream_exit_counts_upsert: (totals.keep_exit_counts,),
    totals.stream_sliding_speeds: (totals.keep_sliding_speeds, watched_segments),
    totals.stream_zone_compliance: (totals.keep_zone_compliance, speed_zones),
    vehicles.stream_fastest_vehicle_upsert: (vehicles.keep_fastest_vehicles,),
    vehicles.stream_latest_positions: (vehicles.keep_latest_positions,),
    vehicles.stream_vehicle_sessions: (vehicles.keep_sessions,),
    breakdowns.stream_stopped_vehicles: (breakdowns.keep_breakdown_alerts,),
    ramps.stream_entry_exit_match: (ramps.keep_ramp_matches,),
}


@pytest.fixture
def every_batch_twice():
    """Call each sink twice per micro-batch, as Spark does when a job fails before committing."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_replay(writer, sink):
        def write_twice(batch_df, batch_id):
            checkpointed_df = batch_df.checkpoint()
            sink(checkpointed_df, batch_id)
            sink(checkpointed_df, batch_id)

        return original_foreach_batch(writer, write_twice)

    with patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_replay):
        yield


@pytest.fixture(params=["rewritten", "patched"])
def arrive(spark, feed, tmp_path, request, monkeypatch):
    """Return a function that writes reports to the feed, runs a job and returns its table."""
    if request.param == "patched":
        monkeypatch.setattr(revisable, "MAX_PATCH_SHARE", 1000)
    delivery_counter = count()

    def deliver_and_run(job, *reports):
        delivery = next(delivery_counter)
        batch = [report._replace(delivery=delivery) for report in reports]
        write_report_deliveries(
            make_reports_df(spark, assign_report_ids(batch, 100 * delivery + 1)),
            feed.folder,
        )
        return job(spark, feed, str(tmp_path / "table"))

    return deliver_and_run


@pytest.mark.usefixtures("every_batch_twice")
def test_incremental_late_reports_match_reference_sql(
    spark, feed, tmp_path, awkward_recording
):
    reports_df = position_reports(spark, awkward_recording)
    for (delivery,) in sorted(reports_df.select("delivery").distinct().collect()):
        write_report_deliveries(
            reports_df.filter(col("delivery") == delivery), feed.folder
        )
        result_df = stragglers.keep_late_reports(spark, feed, str(tmp_path / "table"))
    assert_same_table(
        result_df,
        run_sql(get_reference_sql(stragglers.stream_late_reports), awkward_recording),
    )


def test_max_bytes_per_batch_splits_backlog_into_micro_batches(spark, feed, tmp_path):
    reports = [Report(delivery=delivery, time_s=delivery % 2) for delivery in range(3)]
    write_report_deliveries(make_reports_df(spark, reports), feed.folder)
    rate_limited_feed = replace(feed, max_bytes_per_batch=1)
    result_df = loading.keep_distinct_reports(
        spark, rate_limited_feed, str(tmp_path / "table")
    )
    assert_rows(result_df.select("time_s"), [(0,), (1,)])
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 3


@pytest.fixture
def deduplicate(spark, feed, tmp_path):
    """Return a function that writes reports to the feed and returns the deduplicated table."""

    def deliver_and_run(*reports):
        write_report_deliveries(make_reports_df(spark, reports), feed.folder)
        return loading.keep_distinct_reports(spark, feed, str(tmp_path / "table"))

    return deliver_and_run


@pytest.mark.parametrize(
    ("limit", "passes"), [(2, 2), (3, 3)], ids=["shuffled", "broadcast"]
)
def test_deduplication_counts_batch_without_extra_scan(
    spark, deduplicate, monkeypatch, limit, passes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", limit)
    with rows_read(spark, Feed, "reports") as first_run_reads:
        deduplicate(Report(time_s=0))
    with rows_read(spark, Feed, "reports") as second_run_reads:
        result_df = deduplicate(
            Report(time_s=0), Report(time_s=30), Report(time_s=3600)
        )
    assert_rows(result_df.select("time_s"), [(0,), (30,), (3600,)])
    assert (first_run_reads.value, second_run_reads.value) == (1, passes * 3)


@pytest.mark.parametrize(
    "limit", [0, joins.MAX_BROADCAST_VALUES], ids=["shuffled", "broadcast"]
)
def test_deduplication_is_null_safe_across_empty_batches(
    deduplicate, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", limit)
    invalid_reports = [Report(time_s=None), Report(vid=None)]
    sparse = Report(time_s=-1, speed=None, xway=None, lane=None, dir=None, seg=None)
    assert_rows(deduplicate(*invalid_reports), [])
    assert_rows(
        deduplicate(*[sparse._replace(report_id=9)] * 2).select("speed"), [(None,)]
    )
    assert_rows(deduplicate(*invalid_reports).select("speed"), [(None,)])
    assert_rows(
        deduplicate(sparse, sparse._replace(speed=5)).select("speed"), [(None,), (5,)]
    )


def test_fastest_vehicle_is_replaced_when_its_average_drops(arrive):
    run = partial(arrive, vehicles.keep_fastest_vehicles)
    assert_rows(
        run(Report(vid=1, speed=90), Report(vid=2, speed=70)), [(0, 0, 1, 90, 2)]
    )
    assert_rows(run(Report(vid=1, speed=10)), [(0, 0, 2, 70, 2)])


def test_late_report_does_not_overwrite_newer_position(arrive):
    run = partial(arrive, vehicles.keep_latest_positions)
    run(Report(time_s=60, seg=48, lane=None, speed=None))
    assert_rows(run(Report(time_s=30, lane=4)), [(1, 60, 0, 0, 48, None, None, False)])


def test_late_report_merges_sessions_across_hour_boundary(arrive):
    run = partial(arrive, vehicles.keep_sessions)
    sessions_df = run(Report(time_s=3500), Report(time_s=3740, speed=80))
    assert_rows(sessions_df, [(0, 1, 3500, 3500, 1, 50), (0, 1, 3740, 3740, 1, 80)])
    assert_rows(run(Report(time_s=3620, speed=None)), [(0, 1, 3500, 3740, 3, 80)])


def test_alert_is_raised_extended_shortened_and_retracted(arrive):
    def run(*times, speed=0):
        reports = (Report(time_s=time, speed=speed) for time in times)
        alerts_df = arrive(breakdowns.keep_breakdown_alerts, *reports)
        return alerts_df.select("start_time", "alert_time", "end_time", "n_reports")

    assert_rows(run(2760, 2880, 3000), [])
    assert_rows(run(3120), [(2760, 3120, 3120, 4)])
    assert_rows(run(3240, 3360, 3480, 3600, 3720), [(2760, 3120, 3720, 9)])
    assert_rows(run(3840), [(2760, 3120, 3840, 10)])
    assert_rows(run(3600, speed=5), [(2760, 3120, 3480, 7)])
    assert_rows(run(3120, speed=5), [])


def test_late_moving_report_splits_multi_hour_stop(arrive):
    run = partial(arrive, breakdowns.keep_breakdown_alerts)
    run(*(Report(time_s=time, speed=0) for time in range(0, 36_000, 120)))
    alerts_df = run(Report(time_s=18_010)).select("start_time", "end_time", "n_reports")
    assert_rows(alerts_df, [(0, 18_000, 151), (18_120, 35_880, 149)])


def test_alert_job_scans_batch_twice_and_history_once(spark, arrive):
    run = partial(arrive, breakdowns.keep_breakdown_alerts)
    run(*(Report(time_s=time, speed=0) for time in (0, 30, 60, 90)))
    with rows_read(spark, Feed, "reports") as batch_reads, rows_read(
        spark, AppendTable, "read"
    ) as history_reads:
        alerts_df = run(Report(time_s=120, speed=0), Report(vid=2), Report(vid=3))
    assert_rows(alerts_df.select("vid", "n_reports"), [(1, 5)])
    assert (batch_reads.value, history_reads.value) == (2 * 3, 4 + 3)


def test_skips_history_scan_for_moving_vehicles_without_alerts(spark, arrive):
    run = partial(arrive, breakdowns.keep_breakdown_alerts)
    run(
        Report(vid=2, speed=0),
        *(Report(time_s=time, speed=0) for time in (0, 30, 60, 90)),
    )
    with rows_read(spark, AppendTable, "read") as history_reads:
        alerts_df = run(Report(vid=2, time_s=30), Report(vid=1, xway=5))
    assert_rows(alerts_df.select("xway", "vid", "n_reports"), [(0, 1, 4)])
    assert history_reads.value == 0


def test_alerts_ignore_duplicate_stale_and_incomplete_reports(arrive):
    def run(*reports):
        return arrive(breakdowns.keep_breakdown_alerts, *reports).select(
            "start_time", "n_reports"
        )

    incomplete = [
        Report(time_s=3590)._replace(**{column: None}) for column in REPORT_COLUMNS
    ]
    stopped = [Report(50 + i, time_s=3540 + 30 * i, speed=0) for i in range(4)]
    assert_rows(run(*incomplete), [])
    assert_rows(run(*stopped[:3], *stopped[:3]), [])
    assert_rows(run(*stopped, *incomplete), [(3540, 4)])
    assert_rows(run(Report(49, time_s=3570)), [(3540, 4)])
    assert_rows(run(Report(time_s=3570, speed=-1), Report(time_s=3700)), [])


@pytest.mark.parametrize("step", ["revise", "_publish"])
def test_alert_is_retracted_on_retry_after_crash(arrive, step):
    run = partial(arrive, breakdowns.keep_breakdown_alerts)
    run(
        *(
            Report(vid=vid, time_s=time, speed=0)
            for vid in (1, 2)
            for time in (0, 30, 60, 90)
        )
    )
    with crashing(revisable.RevisableTable, step, before_call=1):
        with pytest.raises(StreamingQueryException, match=Crash.__name__):
            run(Report(vid=1, time_s=45))
    assert_rows(run(Report(vid=3)).select("vid"), [(2,)])


def test_late_report_extends_long_session_without_rewriting_later_partitions(
    arrive, tmp_path
):
    run = partial(arrive, vehicles.keep_sessions)
    run(*(Report(time_s=time) for time in [*range(0, 12_000, 120), 36_000]))
    later_partition_files = sorted((tmp_path / "table" / "end_hour=36000").iterdir())
    sessions_df = run(Report(time_s=-120)).select("start_time", "end_time", "n_reports")
    assert_rows(sessions_df, [(-120, 11_880, 101), (36_000, 36_000, 1)])
    assert (
        sorted((tmp_path / "table" / "end_hour=36000").iterdir())
        == later_partition_files
    )


def test_entries_match_earliest_exit_when_reports_arrive_out_of_order(arrive):
    def run(*reports):
        return arrive(ramps.keep_ramp_matches, *reports).select(
            "entry_time", "exit_time"
        )

    assert_rows(run(Report(time_s=7100, lane=4)), [])
    entries = (Report(time_s=3499, lane=0), Report(time_s=3500, lane=0))
    assert_rows(run(*entries), [(3499, None), (3500, 7100)])
    assert_rows(run(Report(time_s=3700, lane=4)), [(3499, 3700), (3500, 3700)])


def test_ingestion_recovers_from_partial_write_and_reads_only_new_files(
    spark, feed, tmp_path
):
    run = partial(loading.keep_loading, spark, feed, str(tmp_path / "out"))
    truncated_line = "10,1,5"  # Deliberately malformed test input.
    write_lines(
        tmp_path / "feed" / "delivery=0" / "a.csv", ["10,1,50,0,4,0,47", truncated_line]
    )
    with crashing(AppendTable, "append", before_call=2):
        with pytest.raises(StreamingQueryException, match=Crash.__name__):
            run()
    assert_rows(run(), [(0, 1, 1, 10, 10)])
    write_lines(tmp_path / "feed" / "delivery=0" / "b.csv", ["5,1,50,0,4,0,47"])
    write_lines(tmp_path / "feed" / "delivery=1" / "a.csv", [truncated_line])
    assert_rows(run(), [(0, 2, 1, 5, 10), (1, 0, 1, None, None)])
    assert spark.read.parquet(str(tmp_path / "out" / "reports")).count() == 2


@pytest.mark.parametrize(
    "query",
    [
        loading.stream_dedup_reports,
        vehicles.stream_latest_positions,
        vehicles.stream_vehicle_sessions,
        ramps.stream_entry_exit_match,
    ],
    ids=lambda query: query.__name__,
)
def test_small_batch_has_bounded_write_amplification(
    spark, feed, tmp_path, ordinary_recording, query
):
    (job,) = ORDER_INDEPENDENT_JOBS[query]
    reports_df = position_reports(spark, ordinary_recording)
    on_ramp = col("lane").isin(0, 4) & col("vid").between(1, 999_999_998)
    in_small_batch = (hash_bucket(200, "report_id") == 0) & on_ramp.eqNullSafe(True)
    write_report_deliveries(reports_df.filter(~in_small_batch), feed.folder)
    job(spark, feed, str(tmp_path / "table"))
    write_report_deliveries(reports_df.filter(in_small_batch), feed.folder)
    with rows_written(tmp_path / "table") as written_counts:
        result_df = job(spark, feed, str(tmp_path / "table"))
    assert 0 < sum(written_counts) < result_df.count() / 15
    assert_same_table(result_df, run_sql(get_reference_sql(query), ordinary_recording))


def test_rejects_new_checkpoint_for_existing_table(spark, feed, tmp_path):
    write_report_deliveries(make_reports_df(spark, [Report()]), feed.folder)
    vehicles.keep_sessions(spark, feed, str(tmp_path / "table"))
    with pytest.raises(MixedRunsError, match="max_gap"):
        vehicles.keep_sessions(spark, feed, str(tmp_path / "table"), max_gap=5)
    new_checkpoint_feed = replace(feed, checkpoint=str(tmp_path / "second"))
    with pytest.raises(MixedRunsError, match="another run"):
        vehicles.keep_sessions(spark, new_checkpoint_feed, str(tmp_path / "table"))


@pytest.mark.parametrize(
    ("job", "schema", "first", "without_effect", "changed"),
    [
        (
            totals.keep_sliding_speeds,
            WATCHED_SEGMENTS_SCHEMA,
            (1, 47),
            (2, 47),
            (1, 48),
        ),
        (
            totals.keep_zone_compliance,
            SPEED_ZONES_SCHEMA,
            (1, 45, 30, 45, 60),
            (2, None, 30, 45, 60),
            (1, 55, 30, 45, 60),
        ),
    ],
)
def test_rejects_changed_config_table(
    spark, feed, tmp_path, job, schema, first, without_effect, changed
):
    write_report_deliveries(make_reports_df(spark, [Report()]), feed.folder)
    run = partial(job, spark, feed, str(tmp_path / "table"))
    assert (initial_rows := run(frame(spark, [first], schema)).collect())
    with pytest.raises(MixedRunsError):
        run(frame(spark, [changed], schema))
    assert_rows(
        run(frame(spark, [without_effect, first], schema)),
        list(map(tuple, initial_rows)),
    )
