"""Predict from a vehicle's approach whether it will speed in a controlled zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, explode, lit, sequence

from milepost.catalog import query
from milepost.functions.predicates import (
    eastbound,
    has_vehicle_speed,
    is_speed_check_reading,
)
from milepost.functions.times import HOUR, MINUTE, hour_start
from milepost.models.training import TRAIN_BEFORE, predict_probability, split_train_test
from milepost.operators.tracks import VEHICLE_KEYS
from milepost.operators.windows import over_limit, vehicle_averages
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.tables import position_reports

APPROACH_SEGMENTS = 10
APPROACH_SECONDS = 15 * MINUTE

_VISIT_KEYS = [*VEHICLE_KEYS, "hour_start"]


def predict_speeders(
    reports: DataFrame,
    check: SpeedCheck = CONTROLLED_ZONE,
    train_before: int = TRAIN_BEFORE,
) -> DataFrame:
    """Train on visits in hours that start before ``train_before`` and score the rest.

    A visit is a vehicle's reports in the zone during one hour. Its ``sped`` label is true if the
    truncated mean speed exceeds the limit. Features come only from the approach: the vehicle's
    reports upstream of the zone shortly before the visit. Visits without an approach are excluded.
    """
    visits = vehicle_averages(
        reports.filter(is_speed_check_reading(check)), HOUR
    ).select(
        *VEHICLE_KEYS,
        col("window_start").alias("hour_start"),
        "first_time",
        over_limit(check.speed_limit).alias("sped"),
    )
    lead_time = col("first_time") - col("time_s")
    dataset = (
        visits.join(_aggregate_approach_speeds(reports, check), _VISIT_KEYS)
        .filter(lead_time.between(1, APPROACH_SECONDS))
        .groupBy(*_VISIT_KEYS, "sped")
        .agg(
            _weighted_mean_speed(lit(1)).alias("mean_speed"),
            _weighted_mean_speed(exp(-lead_time / MINUTE)).alias("closing_speed"),
            F.max("top_speed").alias("top_speed"),
        )
    )
    features = {
        name: col(name) for name in ("mean_speed", "closing_speed", "top_speed")
    }
    passthrough_cols = [*_VISIT_KEYS, "sped"]
    train_df, test_df = split_train_test(
        dataset, passthrough_cols, features, col("hour_start") < train_before
    )
    probability = col("prediction").alias("speeding_probability")
    return predict_probability(train_df, test_df, "sped").select(
        *passthrough_cols, probability
    )


def _aggregate_approach_speeds(reports: DataFrame, check: SpeedCheck) -> DataFrame:
    """Aggregate approach speeds per vehicle and second, with a row for each candidate visit hour.

    Pre-aggregating bounds the join fan-out per visit, even when many vehicles share an id.
    """
    before_zone = col("seg").between(
        check.start_segment - APPROACH_SEGMENTS, check.start_segment - 1
    )
    first_hour, last_hour = (
        hour_start(col("time_s") + offset) for offset in (1, APPROACH_SECONDS)
    )
    return (
        reports.filter(eastbound() & before_zone & has_vehicle_speed())
        .groupBy(*VEHICLE_KEYS, "time_s")
        .agg(
            count("*").alias("n_reports"),
            F.sum("speed").alias("speed_sum"),
            F.max("speed").alias("top_speed"),
        )
        .withColumn("hour_start", explode(sequence(first_hour, last_hour, lit(HOUR))))
    )


def _weighted_mean_speed(weight: Column) -> Column:
    return F.sum(weight * col("speed_sum")) / F.sum(weight * col("n_reports"))


@query
def predict_zone_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding probability and actual outcome for each vehicle approaching the controlled zone."""
    return predict_speeders(position_reports(spark, data_dir))
