"""Deduplicate resent reports into a table holding the latest version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from milepost.catalog import query
from milepost.functions.predicates import present
from milepost.functions.times import hour_start
from milepost.sources.revisable import RevisableTable
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import position_reports

REPORT_KEY_COLUMNS = ("xway", "vid", "time_s")
READING_COLUMNS = ("speed", "lane", "dir", "seg")

_SCHEMA = (
    "xway bigint, vid bigint, time_s bigint, report_id bigint, first_report_id bigint, "
    "speed int, lane int, dir int, seg int, hour_start bigint"
)


def merge_deliveries(reports: DataFrame, table_path: str) -> DataFrame:
    """Upsert one or more deliveries into the table at ``table_path`` and return the table.

    Reports are keyed by expressway, vehicle and time. All values come from the version with the
    highest ``report_id``, and ``first_report_id`` records the lowest. The merge is therefore
    idempotent and order-independent. Only the affected hourly partitions are read.
    """
    spark = reports.sparkSession
    table = RevisableTable(
        spark, table_path, _SCHEMA, "hour_start", keys=REPORT_KEY_COLUMNS
    )
    updates = reports.filter(present(*REPORT_KEY_COLUMNS)).withColumns(
        {"first_report_id": col("report_id"), "hour_start": hour_start()}
    )
    table.merge(updates, _get_latest_versions)
    return table.read().drop("hour_start")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_versions = versions.groupBy(*REPORT_KEY_COLUMNS).agg(
        F.max("report_id").alias("report_id"),
        F.min("first_report_id").alias("first_report_id"),
        *(max_by(name, "report_id").alias(name) for name in READING_COLUMNS),
    )
    return latest_versions.withColumn("hour_start", hour_start())


@query
def merge_resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later deliveries over earlier ones and return the latest version of each report."""
    table_path = f"{create_scratch_folder(spark, 'resends')}/reports"
    reports = position_reports(spark, data_dir)
    min_delivery, max_delivery = (
        reports.agg(F.min("delivery"), F.max("delivery")).fillna(0).first()
    )
    is_earlier = col("delivery") < (min_delivery + max_delivery) // 2
    merge_deliveries(reports.filter(is_earlier), table_path)
    return merge_deliveries(reports.filter(~is_earlier), table_path)
