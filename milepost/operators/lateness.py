"""Track the event-time high-water mark at the arrival of each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.operators.joins import look_up
from milepost.operators.ordering import order_within_keys, max_before


def get_max_time_per_delivery(reports: DataFrame) -> DataFrame:
    """Return the maximum event time in each delivery as ``latest_time``."""
    return reports.groupBy("delivery").agg(F.max("time_s").alias("latest_time"))


def with_stream_time(reports: DataFrame, max_times: DataFrame) -> DataFrame:
    """Add ``stream_time``: the maximum event time in earlier deliveries, null if there are none.

    ``max_times`` holds rows from :func:`get_max_time_per_delivery` and must have at least one for
    each delivery in ``reports``.
    """
    per_delivery = max_times.groupBy("delivery").agg(
        F.max("latest_time").alias("latest_time")
    )
    deliveries = order_within_keys(per_delivery, keys=[], order=["delivery"])
    stream_times = deliveries.scan(stream_time=max_before(col("latest_time"))).rows()
    return look_up(reports, stream_times.drop("latest_time"), ["delivery"])
