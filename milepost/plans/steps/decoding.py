"""Individual steps for reading text files, parsing typed fields and writing output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, when

from milepost.catalog import query
from milepost.functions.fields import (
    ALL_FIELDS,
    JOB_FIELDS,
    REPORT_COLUMNS,
    field_error,
    parse_field,
    split_line,
)
from milepost.functions.predicates import has_vehicle_speed, present
from milepost.functions.times import event_timestamp
from milepost.jobs.segments import SegmentResults, segment_job
from milepost.jobs.windowed import write_outputs
from milepost.operators.decode import get_valid_reports
from milepost.road import MONITORED_SEGMENT
from milepost.sources.replay import write_line_deliveries
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import position_reports, report_lines
from milepost.sources.text import read_lines, write_csv


@query
def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line with its delivery, as the jobs read it from text files."""
    files = write_line_deliveries(
        report_lines(spark, data_dir), f"{create_scratch_folder(spark, 'scan')}/input"
    )
    return read_lines(spark.read, files).select("delivery", "line")


@query
def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into seven string fields, with nulls where the line is too short."""
    string_cols = (
        get("parts", field.position).alias(field.column) for field in ALL_FIELDS
    )
    return (
        report_lines(spark, data_dir)
        .withColumn("parts", split_line())
        .select("line_id", *string_cols)
    )


@query
def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven fields of each line to integers, with nulls for invalid fields."""
    parsed_cols = (
        when(field_error("parts", field).isNull(), parse_field("parts", field)).alias(
            field.column
        )
        for field in ALL_FIELDS
    )
    tokenized_lines = report_lines(spark, data_dir).withColumn("parts", split_line())
    return tokenized_lines.select("line_id", *parsed_cols)


@query
def project_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select time, expressway and lane from each line that is valid for the exit job."""
    return _decode_for_job("exit", report_lines(spark, data_dir))


@query
def project_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all fields except lane from each line that is valid for the speeding job."""
    return _decode_for_job("speeding", report_lines(spark, data_dir))


@query
def project_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all fields except lane and direction from each line that is valid for the segment job."""
    return _decode_for_job("segment", report_lines(spark, data_dir))


@query
def seconds_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's time in seconds to an event timestamp."""
    reports = position_reports(spark, data_dir)
    return reports.select("report_id", "time_s", event_timestamp().alias("event_ts"))


@query
def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete reports as headerless CSV and read them back."""
    complete_reports = position_reports(spark, data_dir).filter(
        present(*REPORT_COLUMNS)
    )
    return write_csv(
        complete_reports.select(*REPORT_COLUMNS),
        f"{create_scratch_folder(spark, 'csv')}/reports",
    )


@query
def multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both CSV outputs of the segment job from a single aggregation of the typed reports."""
    scratch_dir = create_scratch_folder(spark, "csv")
    job = segment_job(
        MONITORED_SEGMENT, f"{scratch_dir}/averages", f"{scratch_dir}/fastest"
    )
    reports = position_reports(spark, data_dir).filter(job.keep & has_vehicle_speed())
    return SegmentResults(
        *write_outputs(job.aggregate(reports), job.outputs)
    ).combined()


def _decode_for_job(job_name: str, lines: DataFrame) -> DataFrame:
    return get_valid_reports(lines.select("line_id", "line"), JOB_FIELDS[job_name])
