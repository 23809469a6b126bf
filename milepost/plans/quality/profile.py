"""Profile each delivery for missing values, out-of-range readings, duplicates and resends."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from milepost.catalog import query
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.predicates import in_valid_range, present
from milepost.road import VALID_RANGES
from milepost.sources.tables import position_reports

_ROW_COUNTS = ("n_rows", "n_incomplete", "n_out_of_range")


def profile_feed(reports: DataFrame) -> DataFrame:
    """Count the rows with each type of data quality issue, per delivery and expressway.

    A duplicate is an extra row with the same ``report_id``; a resend is an extra ``report_id`` for
    the same vehicle and time. Aggregating by report and then by reading gives both exact counts
    without expanding the input for two distinct aggregates.
    """
    out_of_range = reduce(
        operator.or_, (~in_valid_range(column) for column in VALID_RANGES)
    )
    row_totals = [F.sum(name).alias(name) for name in _ROW_COUNTS]
    reading_keys = ("delivery", "xway", "vid", "time_s")

    per_report = reports.groupBy(*reading_keys, "report_id").agg(
        count("*").alias("n_rows"),
        count_if(~present(*REPORT_COLUMNS)).alias("n_incomplete"),
        count_if(out_of_range).alias("n_out_of_range"),
    )
    per_reading = per_report.groupBy(*reading_keys).agg(
        *row_totals, count("*").alias("n_sent")
    )
    resend_count = when(present("vid", "time_s"), col("n_sent") - 1).otherwise(0)
    return per_reading.groupBy("delivery", "xway").agg(
        *row_totals,
        F.sum(col("n_rows") - col("n_sent")).alias("n_repeated"),
        F.sum(resend_count).alias("n_resent"),
    )


@query
def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, out-of-range, duplicate and resent rows per delivery and expressway."""
    return profile_feed(position_reports(spark, data_dir))
