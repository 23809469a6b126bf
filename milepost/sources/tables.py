"""Readers for the tables of a recording, each stored as ``<table>.parquet`` in one folder.

Explicit schemas avoid running a schema inference job on every read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITION_REPORTS_SCHEMA = (
    "report_id bigint, delivery int, time_s bigint, vid bigint, speed int, xway bigint, "
    "lane int, dir int, seg int"
)
REPORT_LINES_SCHEMA = "line_id bigint, delivery int, file_name string, line string"
SPEED_ZONES_SCHEMA = "zone_id bigint, speed_limit int, window_seconds int, start_segment int, end_segment int"
WATCHED_SEGMENTS_SCHEMA = "watch_id bigint, seg int"


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed reports as received. Rows with the same ``report_id`` are duplicates."""
    return spark.read.schema(POSITION_REPORTS_SCHEMA).parquet(
        f"{data_dir}/position_reports.parquet"
    )


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw text reports, one row per line."""
    return spark.read.schema(REPORT_LINES_SCHEMA).parquet(
        f"{data_dir}/report_lines.parquet"
    )


def speed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configured speed checks, without validation."""
    return spark.read.schema(SPEED_ZONES_SCHEMA).parquet(
        f"{data_dir}/speed_zones.parquet"
    )


def watched_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segment watch requests, without validation."""
    return spark.read.schema(WATCHED_SEGMENTS_SCHEMA).parquet(
        f"{data_dir}/watched_segments.parquet"
    )
