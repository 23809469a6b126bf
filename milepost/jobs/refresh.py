"""Incrementally refresh hourly average speeds per vehicle and segment as deliveries arrive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    struct,
    when,
)

from milepost.catalog import query
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.numbers import mean_of_totals
from milepost.functions.predicates import present
from milepost.functions.times import hour_start
from milepost.sources.revisable import RevisableTable
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import position_reports

# When refreshing from a recorded dataset, deliveries from this number onward count as new.
FIRST_NEW_DELIVERY = 5

_KEYS = ("hour_start", "xway", "seg", "vid")
_SCHEMA = (
    "hour_start bigint, xway bigint, seg int, vid bigint, n_reports bigint, speed_sum bigint, "
    "avg_speed int, old_avg_speed int, last_delivery int"
)


class ChangedDeliveryError(ValueError):
    """Raised when a previously applied delivery has changed other than by appending reports."""


class _DeliveryWatermark(NamedTuple):
    """High-water mark for a delivery: the table includes all its reports up to ``last_id``."""

    delivery: int
    last_id: int
    n_reports: int
    checksum: int

    @property
    def content(self) -> tuple[int, int]:
        return self.n_reports, self.checksum

    @property
    def name(self) -> str:
        return "_".join(map(str, ("delivery", *self)))


def apply_deliveries(reports: DataFrame, table_path: str) -> DataFrame:
    """Merge complete or partial deliveries into the averages table at ``table_path``.

    Each row stores its sum and count, so the result matches a full rebuild while reading only the
    affected hourly partitions. For a previously applied delivery, only reports with a higher
    ``report_id`` are added; if it has changed in any other way, nothing is applied and
    :class:`ChangedDeliveryError` is raised. ``old_avg_speed`` is a row's average before its most
    recent update.
    """
    table = RevisableTable(
        reports.sparkSession, table_path, _SCHEMA, "hour_start", keys=_KEYS
    )
    is_new, watermarks = _plan_incremental_load(reports, table.applied_inputs())
    has_required_fields = present("time_s", "vid", "speed", "xway", "seg")
    increments = reports.filter(is_new & has_required_fields).select(
        hour_start(),
        "xway",
        "seg",
        "vid",
        lit(1).alias("n_reports"),
        col("speed").alias("speed_sum"),
        col("delivery").alias("last_delivery"),
    )
    table.merge(
        increments, _merge_totals, inputs=[watermark.name for watermark in watermarks]
    )
    return table.read()


def describe_refresh(averages: DataFrame, first_new_delivery: int) -> DataFrame:
    """Label each row with its outcome in the latest refresh, starting at ``first_new_delivery``."""
    is_affected = col("last_delivery") >= first_new_delivery
    outcome = when(~is_affected, "untouched").when(present("old_avg_speed"), "updated")
    previous_avg = when(is_affected, col("old_avg_speed")).otherwise(col("avg_speed"))
    return averages.select(
        *_KEYS,
        "n_reports",
        "avg_speed",
        previous_avg.alias("old_avg_speed"),
        outcome.otherwise("inserted").alias("outcome"),
    )


def _plan_incremental_load(
    reports: DataFrame, applied_inputs: list[str]
) -> tuple[Column, list[_DeliveryWatermark]]:
    """Return a predicate for unapplied reports and the delivery watermarks to commit with them."""
    parts = (
        name.split("_")[1:] for name in applied_inputs if name.startswith("delivery_")
    )
    committed = {
        w.delivery: w
        for w in sorted(_DeliveryWatermark(*map(int, values)) for values in parts)
    }
    last_ids = [
        lit(value).cast("bigint") for w in committed.values() for value in w[:2]
    ]
    last_id = create_map(*last_ids)[col("delivery")] if committed else lit(None)
    is_applied = coalesce(col("report_id") <= last_id, lit(False))

    row_hash = F.hash(*REPORT_COLUMNS)
    total_aggs = F.max("report_id"), count("*"), F.sum(row_hash)
    applied_aggs = struct(count_if(is_applied), F.sum(when(is_applied, row_hash)))
    watermarks = []
    for *values, applied_stats in (
        reports.groupBy("delivery").agg(*total_aggs, applied_aggs).collect()
    ):
        incoming = _DeliveryWatermark(*values)
        previous = committed.get(incoming.delivery)
        if previous and previous.content == incoming.content:
            continue
        if previous and previous.content != applied_stats:
            raise ChangedDeliveryError(
                f"delivery {incoming.delivery} is not the one applied before"
            )
        watermarks.append(incoming)
    return (
        col("delivery").isin([w.delivery for w in watermarks]) & ~is_applied,
        watermarks,
    )


def _merge_totals(stored_and_new: DataFrame) -> DataFrame:
    # Only a key's stored row has an average, so a null marks an incoming row.
    has_new_reports = bool_or(~present("avg_speed"))
    previous_avg = when(has_new_reports, F.max("avg_speed")).otherwise(
        F.max("old_avg_speed")
    )
    totals = stored_and_new.groupBy(*_KEYS).agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("speed_sum").alias("speed_sum"),
        previous_avg.alias("old_avg_speed"),
        F.max("last_delivery").alias("last_delivery"),
    )
    return totals.withColumn("avg_speed", mean_of_totals())


@query
def refresh_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh hourly vehicle averages per segment with new deliveries and report the changes."""
    table_path = f"{create_scratch_folder(spark, 'refresh')}/averages"
    reports = position_reports(spark, data_dir)
    is_new = col("delivery") >= FIRST_NEW_DELIVERY
    apply_deliveries(reports.filter(~is_new), table_path)
    return describe_refresh(
        apply_deliveries(reports.filter(is_new), table_path), FIRST_NEW_DELIVERY
    )
