"""Exit job: count exit-lane reports per expressway and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.catalog import query
from milepost.functions.fields import JOB_FIELDS
from milepost.functions.predicates import in_exit_lane
from milepost.functions.times import HOUR
from milepost.jobs.windowed import Output, WindowJob, run_on_files
from milepost.operators.windows import count_reports
from milepost.road import EXIT_LANE
from milepost.sources.replay import write_line_deliveries
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import report_lines


def exit_job(output_path: str | None) -> WindowJob:
    """Define the exit job, with output columns ``first_time, xway, lane, n_reports``.

    The job counts reports, not distinct vehicles, in both directions. ``first_time`` is the time
    of the hour's earliest exit-lane report. Hours with no such reports produce no row.
    """
    return WindowJob(
        settings={"job": "exits"},
        fields=JOB_FIELDS["exit"],
        keep=in_exit_lane(),
        window_seconds=HOUR,
        per_window=count_reports,
        outputs=[Output(_format_exit_rows, output_path)],
    )


def run_exit_job(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Count exit-lane reports in text files and overwrite ``output_path`` with the CSV result.

    A line with an invalid time, expressway or lane fails the job unless ``quarantine`` is set.
    """
    (counts,) = run_on_files(spark, exit_job(output_path), input_path, quarantine)
    return counts


def _format_exit_rows(counts: DataFrame) -> DataFrame:
    lane = lit(EXIT_LANE).alias("lane")
    return counts.select("first_time", "xway", lane, col("n_reports").cast("int"))


@query
def exit_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exit-lane reports per expressway and hour from raw report lines."""
    work_dir = create_scratch_folder(spark, "exits")
    input_path = write_line_deliveries(
        report_lines(spark, data_dir), f"{work_dir}/input"
    )
    return run_exit_job(
        spark, input_path, f"{work_dir}/counts", quarantine=f"{work_dir}/quarantine"
    )
