"""Reconcile the streaming job's speeding offences against the complete set of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from milepost.catalog import query
from milepost.functions.numbers import mean_of_totals, truncated_mean
from milepost.functions.predicates import is_speed_check_reading, present
from milepost.functions.times import window_start
from milepost.jobs.resends import REPORT_KEY_COLUMNS
from milepost.operators.lateness import get_max_time_per_delivery, with_stream_time
from milepost.operators.tracks import VEHICLE_KEYS
from milepost.operators.windows import per_window
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports


def reconcile_offences(
    reports: DataFrame, check: SpeedCheck = CONTROLLED_ZONE
) -> DataFrame:
    """Return a row per window and vehicle with an offence to ``withdraw``, ``add`` or ``revise``.

    ``live_speed`` is the streaming mean, which includes duplicates and excludes late reports.
    ``settled_speed`` uses only the latest version of each report, including late ones. A revision
    may move a report out of the zone, so reports are deduplicated before out-of-zone rows are
    dropped. Both means come from the same two aggregations, without a join.
    """
    readings = reports.filter(present(*REPORT_KEY_COLUMNS)).withColumn(
        "speed", when(is_speed_check_reading(check), col("speed"))
    )
    watermark_input = readings.withColumn(
        "time_s", when(present("speed"), col("time_s"))
    )
    watermarked = with_stream_time(
        readings, materialize(get_max_time_per_delivery(watermark_input), "clock")
    )
    is_late = col("time_s") < window_start(check.window_seconds, "stream_time")
    on_time_speed = when(is_late, None).otherwise(col("speed"))
    deduplicated = watermarked.groupBy(*REPORT_KEY_COLUMNS).agg(
        F.sum(on_time_speed).alias("live_sum"),
        count(on_time_speed).alias("n_live"),
        max_by("speed", "report_id").alias("speed"),
    )
    with_speed = deduplicated.filter(present("live_sum") | present("speed"))
    means = per_window(with_speed, check.window_seconds, *VEHICLE_KEYS).agg(
        mean_of_totals(F.sum("live_sum"), F.sum("n_live")).alias("live_speed"),
        truncated_mean().alias("settled_speed"),
    )
    live_offence, final_offence = (
        col(name) > check.speed_limit for name in ("live_speed", "settled_speed")
    )
    revise_action = when(col("live_speed") != col("settled_speed"), "revise")
    action = (
        when(live_offence & final_offence, revise_action)
        .when(live_offence, "withdraw")
        .when(final_offence, "add")
    )
    return means.withColumn("action", action).filter(present("action"))


@query
def speeding_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections to streamed speeding offences caused by late and revised reports."""
    return reconcile_offences(position_reports(spark, data_dir))
