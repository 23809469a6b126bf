"""End-to-end tests for the exit, speeding and segment jobs, from text input to CSV output."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from milepost.functions.fields import BYTE_ORDER_MARK
from milepost.jobs.exits import run_exit_job
from milepost.jobs.ingest import BadLineError, validate_files, load_reports
from milepost.jobs.segments import run_segment_job
from milepost.jobs.speeding import run_speeding_job
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.text import read_lines
from milepost.streaming.file_jobs import stream_exit_job
from tests.support import worked_example as example
from tests.support.comparing import assert_rows
from tests.support.worked_example import read_csv_lines, write_lines

# Synthetic input: edge cases that the exit job accepts, and deliberately malformed lines.
ACCEPTED = ["1,2,3,0,4,0,47,9", "1,2,3,0,4", "1,x,3,0,4", "+1,2,3,-0,004"]
REJECTED = {
    "1,2,3,0": ("lane", "missing"),
    ",2,3,0,4": ("time", "missing"),
    "": ("time", "missing"),
    "1,2,3, 0,4": ("xway", "not_integer"),
    '"1",2,3,0,4': ("time", "not_integer"),
    "1.0,2,3,0,4": ("time", "not_integer"),
    "1,2,3,0,\N{ARABIC-INDIC DIGIT FOUR}": ("lane", "not_integer"),
    "time,vid,speed,xway,lane": ("time", "not_integer"),
    "1,2,3,x,1": ("xway", "not_integer"),
    "1,x,3,2147483648,1": ("xway", "overflow"),
}


@pytest.fixture
def reports(tmp_path):
    return write_lines(tmp_path / "reports.csv", example.LINES)


def test_exit_job_writes_expected_counts(spark, reports, tmp_path):
    run_exit_job(spark, reports, str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == sorted(example.EXIT_COUNTS)


def test_speeding_job_writes_expected_speeders(spark, reports, tmp_path):
    run_speeding_job(spark, reports, str(tmp_path / "out"), check=CONTROLLED_ZONE)
    assert read_csv_lines(tmp_path / "out") == sorted(example.SPEEDERS)


def test_segment_job_writes_expected_averages_and_fastest(spark, reports, tmp_path):
    run_segment_job(
        spark, reports, str(tmp_path / "all"), str(tmp_path / "top"), segment=47
    )
    assert read_csv_lines(tmp_path / "all") == sorted(example.AVERAGES)
    assert read_csv_lines(tmp_path / "top") == sorted(example.FASTEST)


def test_each_output_is_optional(spark, reports, tmp_path):
    results = run_segment_job(spark, reports, None, str(tmp_path / "top"), segment=60)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["reports.csv", "top"]
    assert_rows(results.averages, [(9, 0, 70)])


def test_speeding_job_applies_custom_config(spark, reports):
    speeders_df = run_speeding_job(spark, reports, check=SpeedCheck(89, 7, 44, 61))
    assert_rows(speeders_df, [(18, 0, 2, "[ 4 - 5 ]"), (30, 0, 1, "[ 2 ]")])


def test_reversed_segment_range_returns_no_rows(spark, reports):
    assert_rows(run_speeding_job(spark, reports, check=SpeedCheck(0, 30, 60, 45)), [])


def test_vehicle_ids_are_sorted_numerically_across_id_ranges(spark, tmp_path):
    ids = [-(2**31), -70_000, -1, 9, 10, 65_535, 65_536, 700_000, 2**31 - 1]
    input_path = write_lines(
        tmp_path / "in.csv", [f"1,{vid},99,0,1,0,50" for vid in reversed(ids)]
    )
    expected = "[ " + " - ".join(map(str, ids)) + " ]"
    assert_rows(
        run_speeding_job(spark, input_path, check=CONTROLLED_ZONE),
        [(1, 0, 9, expected)],
    )


def test_averages_truncate_toward_zero_and_do_not_overflow(spark, tmp_path):
    lines = [
        "-1,1,-3,0,1,0,47",
        "-3600,1,-4,0,1,0,47",
        *[f"0,2,{2**31 - 1},0,1,0,47"] * 3,
    ]
    results = run_segment_job(
        spark, write_lines(tmp_path / "in.csv", lines), segment=47
    )
    assert_rows(results.averages, [(1, 0, -3), (2, 0, 2**31 - 1)])


def test_rerun_overwrites_output(spark, reports, tmp_path):
    run_segment_job(spark, reports, str(tmp_path / "out"), segment=47)
    run_segment_job(spark, reports, str(tmp_path / "out"), segment=60)
    assert read_csv_lines(tmp_path / "out") == ["9,0,70"]


def test_reads_crlf_and_gzip_files(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.csv", example.LINES[:7], ending="\r\n")
    (tmp_path / "in" / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(example.LINES[7:]).encode())
    )
    run_segment_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), segment=47)
    assert read_csv_lines(tmp_path / "out") == sorted(example.AVERAGES)


def test_strict_mode_validates_only_required_fields(spark, tmp_path):
    assert_rows(
        run_exit_job(spark, write_lines(tmp_path / "in.csv", ACCEPTED)), [(1, 0, 4, 4)]
    )


@pytest.mark.parametrize("line", REJECTED)
def test_strict_mode_fails_on_malformed_line(spark, tmp_path, line):
    input_path = write_lines(tmp_path / "in.csv", [*ACCEPTED, line])
    with pytest.raises(PySparkException, match=r"Bad report line.*in\.csv"):
        run_exit_job(spark, input_path).count()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failed_run_preserves_existing_output(
    spark, configure, reports, tmp_path, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    run_exit_job(spark, reports, str(tmp_path / "out"))
    with pytest.raises(PySparkException, match="Bad report line"):
        run_exit_job(
            spark, write_lines(tmp_path / "bad.csv", REJECTED), str(tmp_path / "out")
        )
    assert read_csv_lines(tmp_path / "out") == sorted(example.EXIT_COUNTS)


def test_lenient_mode_quarantines_malformed_lines_with_errors(spark, tmp_path):
    input_path = write_lines(tmp_path / "in.csv", [*ACCEPTED, *REJECTED])
    for _ in range(2):
        counts_df = run_exit_job(spark, input_path, quarantine=str(tmp_path / "bad"))
    assert_rows(counts_df, [(1, 0, 4, 4)])
    quarantine_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "line", "bad_field", "reason"
    )
    assert_rows(quarantine_df, [(line, *error) for line, error in REJECTED.items()])


@pytest.mark.parametrize("value", [None, "45", 45.0, True, 2**31])
def test_rejects_invalid_parameters_before_reading_input(spark, value):
    with pytest.raises((TypeError, ValueError), match="speed_limit"):
        SpeedCheck(value, 30, 45, 60)
    with pytest.raises((TypeError, ValueError), match="segment"):
        run_segment_job(spark, "no/such/input", segment=value)


def test_window_must_be_positive():
    with pytest.raises(ValueError, match="window_seconds"):
        SpeedCheck(45, 0, 45, 60)


def test_rejects_output_path_containing_input(spark, reports, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        run_exit_job(spark, reports, str(tmp_path))


@pytest.mark.parametrize("name", ["a [1] 100%.csv", "a.csv.gz"])
def test_leading_bom_fails_validation_in_every_reader(spark, feed, tmp_path, name):
    line = "10,1,50,0,4,0,47"
    content = f"{BYTE_ORDER_MARK}{line}\n{line}\n".encode()
    write_lines(tmp_path / "feed" / "sound.csv", [line])
    (tmp_path / "feed" / name).write_bytes(
        gzip.compress(content) if ".gz" in name else content
    )
    lines_df = read_lines(spark.read, feed.folder)
    assert_rows(lines_df.select("line"), [(BYTE_ORDER_MARK + line,), (line,), (line,)])
    validation_df = validate_files(lines_df.withColumn("line_id", lit(0))).filter(
        "job = 'exit'"
    )
    assert_rows(validation_df.select("n_lines", "n_bad"), [(2, 1), (1, 0)])
    with pytest.raises(PySparkException, match="Bad report line"):
        run_exit_job(spark, feed.folder, str(tmp_path / "out"))
    with pytest.raises(BadLineError):
        load_reports(lines_df, str(tmp_path / "table"))
    with pytest.raises(PySparkException, match="Bad report line"):
        stream_exit_job(spark, feed, str(tmp_path / "live"))
