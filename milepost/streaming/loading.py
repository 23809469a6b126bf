"""Streaming ingestion and deduplication of reports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from milepost.catalog import query
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.predicates import present
from milepost.functions.times import hour_start
from milepost.jobs.ingest import parse_reports
from milepost.operators.decode import get_invalid_lines
from milepost.sources.stored import AppendTable
from milepost.sources.text import LINES_SCHEMA
from milepost.streaming.feed import Feed, run_available
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import feed_of_lines, replay_with_restart

_LEDGER_SCHEMA = (
    "delivery int, n_loaded bigint, n_rejected bigint, min_time bigint, max_time bigint"
)


def keep_loading(spark: SparkSession, feed: Feed, output_path: str) -> DataFrame:
    """Ingest each new text file exactly once and return load statistics per delivery.

    Writes three Parquet tables under ``output_path``: ``reports``, ``quarantine`` and ``ledger``.
    The ledger is written last and counts the rows each batch actually stored in the other two.
    """
    start_or_resume_run(spark, feed, {"job": "loaded"}, output_path)
    empty_lines = spark.createDataFrame([], LINES_SCHEMA)
    reports = AppendTable(
        spark, f"{output_path}/reports", parse_reports(empty_lines).schema.toDDL()
    )
    quarantine = AppendTable(
        spark,
        f"{output_path}/quarantine",
        get_invalid_lines(empty_lines).schema.toDDL(),
    )
    ledger = AppendTable(spark, f"{output_path}/ledger", _LEDGER_SCHEMA)

    def load_batch(files: DataFrame, batch_id: int) -> None:
        lines = feed.lines_of(files)
        reports.append(parse_reports(lines), batch_id)
        quarantine.append(get_invalid_lines(lines), batch_id)
        written_rows = reports.read_batch(batch_id).unionByName(
            quarantine.read_batch(batch_id), allowMissingColumns=True
        )
        ledger.append(_compute_load_stats(written_rows), batch_id)

    run_available(feed.files(spark), load_batch, feed.checkpoint)
    return _merge_load_stats(ledger.read())


def keep_distinct_reports(
    spark: SparkSession, feed: Feed, table_path: str
) -> DataFrame:
    """Append deduplicated reports, so that duplicates and redeliveries do not inflate counts.

    Reports are duplicates if all seven fields match. A duplicate can arrive arbitrarily late, so a
    state store would grow without bound. Each batch is instead deduplicated against the target
    table, reading only the affected hourly partitions.
    """
    start_or_resume_run(spark, feed, {"job": "distinct-reports"}, table_path)
    reports = feed.reports(spark).filter(present("time_s", "vid"))
    reports_with_hour = reports.select(*REPORT_COLUMNS, hour_start())
    table = AppendTable(
        spark, table_path, reports_with_hour.schema.toDDL(), "hour_start"
    )
    run_available(reports_with_hour, table.append_unseen, feed.checkpoint)
    return table.read().drop("hour_start")


def _compute_load_stats(written_rows: DataFrame) -> DataFrame:
    return written_rows.groupBy("delivery").agg(
        count("time_s").alias("n_loaded"),
        count("reason").alias("n_rejected"),
        F.min("time_s").alias("min_time"),
        F.max("time_s").alias("max_time"),
    )


def _merge_load_stats(batch_stats: DataFrame) -> DataFrame:
    return batch_stats.groupBy("delivery").agg(
        F.sum("n_loaded").alias("n_loaded"),
        F.sum("n_rejected").alias("n_rejected"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
    )


@query
def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and rejected lines per delivery, replaying the files with one restart."""
    return replay_with_restart(spark, data_dir, keep_loading, feed_of_lines)


@query
def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed reports with duplicates and redeliveries removed."""
    return replay_with_restart(spark, data_dir, keep_distinct_reports)
