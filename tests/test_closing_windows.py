"""Tests for streams that emit each window once: late data, end of input, crashes and restarts."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from milepost.road import CONTROLLED_ZONE
from milepost.sources.replay import write_report_deliveries
from milepost.sources.stored import AppendTable
from milepost.streaming.closing import FeedEndedError
from milepost.streaming.file_jobs import (
    stream_exit_job,
    stream_segment_job,
    stream_speeding_job,
)
from milepost.streaming.ownership import MixedRunsError
from milepost.streaming.stragglers import keep_closed_hours
from tests.support import worked_example as example
from tests.support.comparing import assert_rows
from tests.support.failures import Crash, crashing
from tests.support.recordings import Report, make_reports_df
from tests.support.worked_example import read_csv_lines, write_lines


@pytest.fixture
def deliver(tmp_path):
    def write_delivery_file(delivery, lines, name="a.csv"):
        write_lines(tmp_path / "feed" / f"delivery={delivery}" / name, lines)

    return write_delivery_file


def make_exit_lines(*times):
    return [f"{time},1,50,0,4,0,47" for time in times]


def test_open_windows_are_flushed_at_end_of_input(spark, feed, deliver, tmp_path):
    output = tmp_path / "out"
    deliver(0, example.LINES)
    stream_speeding_job(spark, feed, str(output), check=CONTROLLED_ZONE)
    assert read_csv_lines(output) == sorted(example.SPEEDERS[:-1])
    for _ in range(2):
        stream_speeding_job(
            spark, feed, str(output), check=CONTROLLED_ZONE, end_of_input=True
        )
        assert read_csv_lines(output) == sorted(example.SPEEDERS)


@pytest.mark.parametrize(
    "run_after", [(), (2, 9, 10), (9,)], ids=["backlog", "each", "once"]
)
def test_lateness_is_independent_of_run_schedule(
    spark, feed, deliver, tmp_path, run_after
):
    output = str(tmp_path / "out")
    deliveries = {
        2: make_exit_lines(20, 10),
        9: make_exit_lines(3700, 5),
        10: make_exit_lines(1, 3650),
    }
    for delivery, lines in deliveries.items():
        deliver(delivery, lines)
        if delivery in run_after:
            stream_exit_job(spark, feed, output)
    counts_df = stream_exit_job(spark, feed, output, end_of_input=True)
    assert_rows(counts_df, [(5, 0, 4, 3), (3650, 0, 4, 2)])


def test_filtered_out_reports_do_not_advance_watermark(spark, feed, deliver, tmp_path):
    deliver(0, [*make_exit_lines(3599), "90000,1,50,0,2,0,47"])
    deliver(1, make_exit_lines(30))
    counts_df = stream_exit_job(spark, feed, str(tmp_path / "out"), end_of_input=True)
    assert_rows(counts_df, [(30, 0, 4, 2)])


def test_unpartitioned_feed_treats_each_run_as_one_delivery(spark, feed, tmp_path):
    output = str(tmp_path / "out")
    write_lines(tmp_path / "feed" / "a.csv", make_exit_lines(3600))
    write_lines(tmp_path / "feed" / "b.csv", make_exit_lines(10))
    assert_rows(stream_exit_job(spark, feed, output), [(10, 0, 4, 1)])
    write_lines(tmp_path / "feed" / "c.csv", make_exit_lines(20, 3601))
    counts_df = stream_exit_job(spark, feed, output, end_of_input=True)
    assert_rows(counts_df, [(10, 0, 4, 1), (3600, 0, 4, 2)])


def test_reads_file_added_to_earlier_delivery(spark, feed, deliver, tmp_path):
    deliver(0, make_exit_lines(10))
    deliver(1, make_exit_lines(20))
    stream_exit_job(spark, feed, str(tmp_path / "out"))
    deliver(0, make_exit_lines(30), name="b.csv")
    counts_df = stream_exit_job(spark, feed, str(tmp_path / "out"), end_of_input=True)
    assert_rows(counts_df, [(10, 0, 4, 3)])


def test_output_is_exactly_once_after_crash_between_sinks(
    spark, feed, deliver, tmp_path
):
    averages = tmp_path / "averages"
    fastest = tmp_path / "fastest"
    deliver(0, example.LINES[:6])
    deliver(1, example.LINES[6:])

    def run():
        stream_segment_job(
            spark, feed, str(averages), str(fastest), segment=47, end_of_input=True
        )

    with crashing(AppendTable, "append", before_call=5):
        with pytest.raises(StreamingQueryException, match=Crash.__name__):
            run()
    assert read_csv_lines(averages) and not read_csv_lines(fastest)
    run()
    assert read_csv_lines(averages) == sorted(example.AVERAGES)
    assert read_csv_lines(fastest) == sorted(example.FASTEST)


def test_segment_stream_outputs_are_optional(spark, feed, deliver, tmp_path):
    deliver(0, example.LINES[:6])
    assert stream_segment_job(spark, feed, segment=47) == (None, None)
    results = stream_segment_job(
        spark,
        feed,
        fastest_path=str(tmp_path / "fastest"),
        segment=47,
        end_of_input=True,
    )
    assert results.averages is None
    assert_rows(results.fastest, [(3, 0, 90)])


def test_strict_stream_fails_then_resumes_with_quarantine(
    spark, feed, deliver, tmp_path
):
    output = str(tmp_path / "out")
    quarantine = str(tmp_path / "bad")
    bad_line = "1,2,3,x,1"  # Synthetic malformed line that the lane filter would drop.
    deliver(0, [*make_exit_lines(10), bad_line])
    with pytest.raises(StreamingQueryException, match="Bad report line"):
        stream_exit_job(spark, feed, output)
    counts_df = stream_exit_job(
        spark, feed, output, quarantine=quarantine, end_of_input=True
    )
    assert_rows(counts_df, [(10, 0, 4, 1)])
    assert_rows(
        spark.read.parquet(quarantine).select("delivery", "line"), [(0, bad_line)]
    )


def test_rejects_delivery_after_end_of_input(spark, feed, deliver, tmp_path):
    deliver(0, make_exit_lines(10))
    stream_exit_job(spark, feed, str(tmp_path / "out"), end_of_input=True)
    deliver(1, make_exit_lines(7200))
    with pytest.raises(FeedEndedError):
        stream_exit_job(spark, feed, str(tmp_path / "out"))


def test_windows_close_after_watermark_delay_and_state_persists_across_runs(
    spark, feed, tmp_path
):
    def run(delivery, *times):
        reports = [Report(delivery=delivery, time_s=time, lane=4) for time in times]
        write_report_deliveries(make_reports_df(spark, reports), feed.folder)
        return keep_closed_hours(spark, feed, str(tmp_path / "out"), wait_seconds=100)

    assert_rows(run(0, 50, 3699), [])
    assert_rows(run(1, 40, 3700), [(0, 0, 40, 2)])
    assert_rows(run(2, 30, 7300), [(0, 0, 40, 2), (3600, 0, 3699, 2)])


def test_session_config_is_unchanged(spark, feed, deliver, tmp_path):
    deliver(0, make_exit_lines(10))
    original_conf = spark.conf.getAll
    stream_exit_job(spark, feed, str(tmp_path / "out"))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("first", "late"),
    [(9 * 10**12, 5 * 10**12), (-5 * 10**12, -9 * 10**12), (2**63 - 1, -(2**63))],
)
def test_drops_late_reports_at_extreme_event_times(
    spark, feed, deliver, tmp_path, first, late
):
    deliver(0, make_exit_lines(first))
    deliver(1, make_exit_lines(late))
    counts_df = stream_exit_job(spark, feed, str(tmp_path / "out"), end_of_input=True)
    assert_rows(counts_df, [(first, 0, 4, 1)])


def test_windows_close_at_watermark_across_event_time_gaps(spark, feed, tmp_path):
    def run(delivery, *times):
        reports = [Report(delivery=delivery, time_s=time, lane=4) for time in times]
        write_report_deliveries(make_reports_df(spark, reports), feed.folder)
        closed_hours_df = keep_closed_hours(
            spark, feed, str(tmp_path / "out"), wait_seconds=100
        )
        return closed_hours_df.select("first_time", "n_reports")

    gap = 3600 * 10**15
    assert_rows(run(0, -gap - 1, -gap + 99), [])
    expected_closed = [(-gap - 2, 2), (-gap + 99, 1), (0, 1), (gap - 3601, 1)]
    assert_rows(run(1, -gap - 2, 0, gap - 3601, gap - 1, gap + 99), expected_closed)
    assert_rows(run(2, 1, gap - 2, gap + 100), [*expected_closed, (gap - 2, 2)])


def test_unpartitioned_feed_rejects_file_after_end_of_input(spark, feed, tmp_path):
    write_lines(tmp_path / "feed" / "a.csv", make_exit_lines(10))
    stream_exit_job(spark, feed, str(tmp_path / "out"), end_of_input=True)
    write_lines(tmp_path / "feed" / "b.csv", make_exit_lines(3600, 7200))
    for _ in range(2):
        with pytest.raises(FeedEndedError):
            stream_exit_job(spark, feed, str(tmp_path / "out"), end_of_input=True)
    assert read_csv_lines(tmp_path / "out") == ["10,0,4,1"]


def test_new_run_overwrites_output_and_old_run_cannot_resume(
    spark, feed, deliver, tmp_path
):
    output = str(tmp_path / "out")
    deliver(0, make_exit_lines(10, 3600))
    stream_exit_job(spark, feed, output)
    deliver(0, make_exit_lines(20), name="b.csv")
    stream_exit_job(spark, replace(feed, checkpoint=str(tmp_path / "second")), output)
    with pytest.raises(MixedRunsError, match="another run"):
        stream_exit_job(spark, feed, output, end_of_input=True)
    assert read_csv_lines(tmp_path / "out") == ["10,0,4,2"]


def test_new_run_overwrites_output_when_result_is_empty(spark, feed, deliver, tmp_path):
    write_lines(tmp_path / "out" / "batch=7" / "old.csv", example.SPEEDERS)
    deliver(0, example.LINES)
    no_match_check = replace(CONTROLLED_ZONE, speed_limit=500)
    stream_speeding_job(
        spark, feed, str(tmp_path / "out"), check=no_match_check, end_of_input=True
    )
    assert read_csv_lines(tmp_path / "out") == []


def test_new_run_preserves_output_when_feed_is_missing(spark, feed, tmp_path):
    write_lines(tmp_path / "out" / "batch=7" / "old.csv", example.EXIT_COUNTS)
    with pytest.raises(FileNotFoundError):
        stream_exit_job(spark, feed, str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == sorted(example.EXIT_COUNTS)


def test_rejects_resume_with_different_config(spark, feed, deliver, tmp_path):
    deliver(0, example.LINES)
    stream_segment_job(spark, feed, str(tmp_path / "out"), segment=47)
    with pytest.raises(MixedRunsError, match="47.*48"):
        stream_segment_job(spark, feed, str(tmp_path / "out"), segment=48)
    with pytest.raises(MixedRunsError, match="exits"):
        stream_exit_job(spark, feed, str(tmp_path / "out"))


def test_new_run_rejects_output_directory_with_unrelated_files(
    spark, feed, deliver, tmp_path
):
    write_lines(tmp_path / "out" / "notes.csv", ["keep me"])
    deliver(0, make_exit_lines(10))
    with pytest.raises(MixedRunsError, match="notes.csv"):
        stream_exit_job(spark, feed, str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == ["keep me"]
