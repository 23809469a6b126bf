"""Segment job: compute hourly average speeds per vehicle on one segment and find the fastest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.catalog import query
from milepost.functions.fields import JOB_FIELDS
from milepost.functions.predicates import on_segment
from milepost.functions.times import HOUR
from milepost.jobs.windowed import Output, WindowJob, run_on_files
from milepost.operators.windows import fastest_vehicles, vehicle_averages
from milepost.road import MONITORED_SEGMENT, require_integer
from milepost.sources.replay import write_line_deliveries
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import report_lines


class SegmentResults(NamedTuple):
    """The two outputs of the segment job, both with the columns ``vid, xway, avg_speed``."""

    averages: DataFrame
    fastest: DataFrame

    def combined(self) -> DataFrame:
        """Union both outputs, tagging each row with its ``output_name``."""
        averages, fastest = (
            df.select(lit(name).alias("output_name"), "*")
            for name, df in self._asdict().items()
        )
        return averages.unionByName(fastest)


def segment_job(
    segment: int, averages_path: str | None, fastest_path: str | None
) -> WindowJob:
    """Define the segment job, covering all lanes and both directions.

    The averages output has one row per hour, expressway and vehicle; the fastest output has one
    per hour and expressway. Neither includes the hour, so duplicate rows can occur and are kept.
    """
    require_integer("segment", segment)
    return WindowJob(
        settings={"job": "segment", "segment": segment},
        fields=JOB_FIELDS["segment"],
        keep=on_segment(segment),
        window_seconds=HOUR,
        per_window=vehicle_averages,
        outputs=[
            Output(_format_average_rows, averages_path),
            Output(_select_fastest_rows, fastest_path),
        ],
    )


def run_segment_job(
    spark: SparkSession,
    input_path: str,
    averages_path: str | None = None,
    fastest_path: str | None = None,
    *,
    segment: int,
    quarantine: str | None = None,
) -> SegmentResults:
    """Compute both outputs in one pass over text files, overwriting any output paths with CSV.

    A line with an invalid time, vehicle, speed, expressway or segment fails the job unless
    ``quarantine`` is set.
    """
    job = segment_job(segment, averages_path, fastest_path)
    return SegmentResults(*run_on_files(spark, job, input_path, quarantine))


def _format_average_rows(averages: DataFrame) -> DataFrame:
    return averages.select("vid", "xway", "avg_speed")


def _select_fastest_rows(averages: DataFrame) -> DataFrame:
    return _format_average_rows(fastest_vehicles(averages))


def _run_on_recording(
    spark: SparkSession, data_dir: str, *outputs: str
) -> SegmentResults:
    work_dir = create_scratch_folder(spark, "segment")
    input_path = write_line_deliveries(
        report_lines(spark, data_dir), f"{work_dir}/input"
    )
    paths = [
        f"{work_dir}/{name}" if name in outputs else None
        for name in SegmentResults._fields
    ]
    return run_segment_job(
        spark,
        input_path,
        *paths,
        segment=MONITORED_SEGMENT,
        quarantine=f"{work_dir}/quarantine",
    )


@query
def segment_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly average speed per vehicle on the monitored segment from raw report lines."""
    return _run_on_recording(spark, data_dir, "averages").averages


@query
def segment_fastest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hour's fastest vehicle on the monitored segment from raw report lines."""
    return _run_on_recording(spark, data_dir, "fastest").fastest


@query
def segment_speed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segment job once on raw report lines and return the union of both outputs."""
    return _run_on_recording(spark, data_dir, "averages", "fastest").combined()
