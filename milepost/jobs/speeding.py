"""Speeding job: find eastbound vehicles whose average speed over a segment range exceeds a limit."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.catalog import query
from milepost.functions.fields import JOB_FIELDS
from milepost.functions.predicates import in_speed_check_zone
from milepost.jobs.windowed import Output, WindowJob, run_on_files
from milepost.operators.windows import list_vehicles, over_limit, vehicle_averages
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.replay import write_line_deliveries
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import report_lines


def speeding_job(check: SpeedCheck, output_path: str | None) -> WindowJob:
    """Build the job definition, with output columns ``first_time, xway, n_vehicles, vids``.

    The output has one row per window and expressway with speeding vehicles. ``first_time`` is the
    earliest report time among those vehicles, and ``vids`` lists their IDs, e.g. ``[ 9 - 10 ]``.
    """
    return WindowJob(
        settings={"job": "speeding", **asdict(check)},
        fields=JOB_FIELDS["speeding"],
        keep=in_speed_check_zone(check),
        window_seconds=check.window_seconds,
        per_window=vehicle_averages,
        outputs=[
            Output(
                partial(_build_speeder_rows, speed_limit=check.speed_limit), output_path
            )
        ],
    )


def run_speeding_job(
    spark: SparkSession,
    input_path: str,
    output_path: str | None = None,
    *,
    check: SpeedCheck,
    quarantine: str | None = None,
) -> DataFrame:
    """Find speeding vehicles in text files and overwrite ``output_path`` with the result as CSV.

    ``check`` holds the speed limit, window duration and segment range. A line with an invalid value
    in any field other than the lane fails the job, unless a ``quarantine`` path is given.
    """
    (speeders,) = run_on_files(
        spark, speeding_job(check, output_path), input_path, quarantine
    )
    return speeders


def _build_speeder_rows(averages: DataFrame, speed_limit: int) -> DataFrame:
    speeders = list_vehicles(averages.filter(over_limit(speed_limit)))
    return speeders.select("first_time", "xway", col("n_vehicles").cast("int"), "vids")


@query
def speeding_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeders in the controlled zone per expressway and window, from the recorded lines."""
    scratch_dir = create_scratch_folder(spark, "speeding")
    input_path = write_line_deliveries(
        report_lines(spark, data_dir), f"{scratch_dir}/input"
    )
    return run_speeding_job(
        spark,
        input_path,
        f"{scratch_dir}/speeders",
        check=CONTROLLED_ZONE,
        quarantine=f"{scratch_dir}/quarantine",
    )
