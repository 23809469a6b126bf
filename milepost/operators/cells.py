"""Aggregate traffic flow into cells, one per carriageway, segment and time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from milepost.functions.predicates import is_valid_flow_reading, present
from milepost.functions.times import window_start
from milepost.operators.dealing import repartition_by_keys
from milepost.operators.windows import per_window
from milepost.road import ROAD_SEGMENT


def aggregate_flow_cells(
    reports: DataFrame, seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_reports``, the exact ``mean_speed`` and any extra aggregates per cell.

    Only valid speeds from travel lanes are used, so ramps and faulty sensors do not bias results.

    Extra aggregates, such as a distinct vehicle count, can hold state for nearly every report.
    When any are given, batch input is first repartitioned by cell to bound the partition size.
    """
    flow_reports = reports.filter(
        is_valid_flow_reading() & present("time_s", *ROAD_SEGMENT)
    )
    if extra_aggs and not reports.isStreaming:
        flow_reports = repartition_by_keys(
            flow_reports, window_start(seconds), *ROAD_SEGMENT
        )
    return per_window(flow_reports, seconds, *ROAD_SEGMENT).agg(
        count("*").alias("n_reports"), avg("speed").alias("mean_speed"), *extra_aggs
    )
