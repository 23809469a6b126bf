"""Replay recorded data through a streaming job in a scratch directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.replay import write_line_deliveries, write_report_deliveries
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import position_reports, report_lines
from milepost.streaming.feed import Feed

StreamingTableJob = Callable[[SparkSession, Feed, str], DataFrame]
FeedFactory = Callable[[SparkSession, str], tuple[Feed, str]]


def feed_of_lines(spark: SparkSession, data_dir: str) -> tuple[Feed, str]:
    """Return a feed populated with all recorded text deliveries, and an output path."""
    feed, output_path = _create_empty_feed(spark)
    write_line_deliveries(report_lines(spark, data_dir), feed.folder)
    return feed, output_path


def feed_of_reports(spark: SparkSession, data_dir: str) -> tuple[Feed, str]:
    """Return a feed populated with all recorded typed deliveries, and an output path."""
    feed, output_path = _create_empty_feed(spark)
    write_report_deliveries(position_reports(spark, data_dir), feed.folder)
    return feed, output_path


def replay_with_restart(
    spark: SparkSession,
    data_dir: str,
    job: StreamingTableJob,
    feed_factory: FeedFactory = feed_of_reports,
) -> DataFrame:
    """Run a job on the first half of the deliveries, then resume from its checkpoint on the rest."""
    feed, output_path = feed_factory(spark, data_dir)
    deliveries = feed.arrived(spark)
    job(
        spark,
        replace(feed, deliveries=tuple(deliveries[: len(deliveries) // 2])),
        output_path,
    )
    return job(spark, feed, output_path)


def _create_empty_feed(spark: SparkSession) -> tuple[Feed, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return (
        Feed(f"{scratch_dir}/feed", f"{scratch_dir}/checkpoint"),
        f"{scratch_dir}/output",
    )
