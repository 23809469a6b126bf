"""Tests that the CLI dispatches every job and rejects invalid arguments before Spark starts."""

from __future__ import annotations

import pytest

from milepost import cli
from milepost.sources.replay import write_report_deliveries
from tests.support import worked_example as example
from tests.support.recordings import Report, make_reports_df
from tests.support.worked_example import read_csv_lines, write_lines

ZONE_ARGS = "--speed-limit 45 --window-seconds 30 --start-segment 45 --end-segment 60"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the temp directory."""
    write_lines(tmp_path / "lines" / "a.csv", example.LINES)
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def typed_feed(spark, tmp_path):
    stopped = [Report(time_s=time, speed=0) for time in (30, 60, 90, 120)]
    on_ramp = [Report(lane=0), Report(time_s=150, lane=4), Report(time_s=9000, lane=4)]
    late = [Report(delivery=1, vid=2)]
    write_report_deliveries(
        make_reports_df(spark, stopped + on_ramp + late), str(tmp_path / "typed")
    )


@pytest.mark.parametrize(
    "prefix, suffix", [("", ""), ("stream", "--checkpoint @c --end-of-input")]
)
def test_speeding_job_runs_in_batch_and_streaming_modes(run, tmp_path, prefix, suffix):
    run(f"{prefix} speeding --input @lines --output @out {ZONE_ARGS} {suffix}")
    assert read_csv_lines(tmp_path / "out") == sorted(example.SPEEDERS)


def test_segment_job_writes_both_outputs(run, tmp_path):
    run(
        "segment --input @lines --averages @all --fastest @top --segment 47 --quarantine @bad"
    )
    assert read_csv_lines(tmp_path / "all") == sorted(example.AVERAGES)
    assert read_csv_lines(tmp_path / "top") == sorted(example.FASTEST)


def test_job_prints_result_when_output_is_omitted(run, capsys):
    run("exits --input @lines")
    assert "3599" in capsys.readouterr().out


def test_load_writes_all_lines_to_parquet(run, spark, tmp_path):
    run("load --input @lines --output @out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(example.LINES)


@pytest.mark.usefixtures("typed_feed")
@pytest.mark.parametrize("command", ["export", "merge", "refresh"])
def test_table_jobs_partition_output_by_hour(run, tmp_path, command):
    run(f"{command} --input @typed --output @out")
    assert len(list((tmp_path / "out").glob("hour_start=*"))) == 2


@pytest.mark.usefixtures("typed_feed")
@pytest.mark.parametrize(
    "table",
    [
        "breakdowns",
        "late-reports",
        "closed-hours --wait-seconds 0",
        "fastest-vehicles --segment 47",
        "zone-compliance --zones {}/speed_zones.parquet",
        "sliding-speeds --watched {}/watched_segments.parquet",
    ],
)
def test_keep_command_populates_live_tables(
    run, spark, tmp_path, ordinary_recording, table
):
    run(
        f"keep {table.format(ordinary_recording)} --input @typed --output @out --checkpoint @c"
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_named_query_writes_result(run, spark, tmp_path, ordinary_recording):
    run(f"query lateness_tradeoff --input {ordinary_recording} --output @out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 12


def test_rejects_overlapping_input_and_output_paths(run):
    with pytest.raises(ValueError, match="overlap"):
        run("load --input @lines --output @")


@pytest.mark.parametrize(
    "command",
    [
        "segment --input x",
        "segment --input x --segment 4.5",
        "segment --input x --segment 2147483648",
        "speeding --input x --speed-limit 45",
        f"speeding --input x {ZONE_ARGS} --window-seconds 0",
        "stream exits --input x",
        "query unknown --input x",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(monkeypatch, command):
    monkeypatch.delattr(cli, "start_session")
    with pytest.raises(SystemExit, match="2"):
        cli.main(command.split())
