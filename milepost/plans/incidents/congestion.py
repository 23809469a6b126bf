"""Detect traffic jams as connected components of slow traffic in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from milepost.catalog import query
from milepost.functions.numbers import divide_truncated
from milepost.functions.times import MINUTE
from milepost.operators.cells import aggregate_flow_cells
from milepost.operators.regions import label_regions
from milepost.sources.tables import position_reports

SLOW_SPEED_THRESHOLD = 30


def find_jams(
    reports: DataFrame,
    threshold: int = SLOW_SPEED_THRESHOLD,
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Return one row per traffic jam, with its extent and duration.

    A cell is a segment in one window, and is slow if its mean speed is below ``threshold``.
    Adjacent slow cells on a carriageway, including diagonal neighbours, belong to the same jam.
    """
    slow_cells = aggregate_flow_cells(reports, window_seconds).filter(
        col("mean_speed") < threshold
    )
    window_index = divide_truncated("window_start", lit(window_seconds)).alias(
        "window_no"
    )
    cells = slow_cells.select(
        "xway", "dir", "seg", "window_start", window_index, "n_reports"
    )
    jams = label_regions(cells, ["xway", "dir"], "seg", "window_no")
    return (
        jams.groupBy("xway", "dir", "region")
        .agg(
            F.min("window_start").alias("start_time"),
            min_by("seg", struct("window_start", "seg")).alias("start_seg"),
            (F.max("window_start") + window_seconds).alias("end_time"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            count("*").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("region")
    )


@query
def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traffic jam with its extent and duration."""
    return find_jams(position_reports(spark, data_dir))
