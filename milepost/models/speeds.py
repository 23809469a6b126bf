"""Forecast each segment's mean speed for the next five minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    try_add,
    when,
)

from milepost.catalog import query
from milepost.functions.predicates import eastbound
from milepost.functions.times import HOUR, MINUTE
from milepost.models.training import TRAIN_BEFORE, predict_linear, split_train_test
from milepost.operators.cells import aggregate_flow_cells
from milepost.road import ROAD_SEGMENT, VALID_RANGES
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

WINDOW_SECONDS = 5 * MINUTE

# Traffic this many segments upstream arrives within a window; queues spill back from downstream.
UPSTREAM_SEGMENTS = 6
DOWNSTREAM_SEGMENTS = 2

_CELL_KEYS = [*ROAD_SEGMENT, "window_start"]


def forecast_speeds(reports: DataFrame, train_before: int = TRAIN_BEFORE) -> DataFrame:
    """Train on cells that start before ``train_before`` and predict mean speeds for the rest.

    The linear model uses the segment's latest speed, its trailing one-hour mean, and upstream and
    downstream speeds. Features come only from windows before the one being predicted.
    """
    observed = aggregate_flow_cells(reports, WINDOW_SECONDS).withColumnRenamed(
        "mean_speed", "actual_speed"
    )
    cells = materialize(observed, "cells")
    dataset = _with_lag_features(cells).join(
        _compute_neighbor_speeds(cells), _CELL_KEYS, "left"
    )
    train_df, test_df = split_train_test(
        dataset,
        [*_CELL_KEYS, "actual_speed"],
        _build_features(),
        col("window_start") < train_before,
    )
    min_speed, max_speed = map(lit, VALID_RANGES["speed"])
    predicted = least(greatest("prediction", min_speed), max_speed).alias(
        "predicted_speed"
    )
    forecasts = predict_linear(train_df, test_df, "actual_speed")
    return forecasts.select(*_CELL_KEYS, "actual_speed", predicted)


def _with_lag_features(cells: DataFrame) -> DataFrame:
    """Add lag features and the trailing one-hour mean speed per segment.

    A segment has one cell per window, so partitions stay small regardless of traffic volume.
    """
    segment_window = Window.partitionBy(*ROAD_SEGMENT).orderBy("window_start")
    return cells.withColumns(
        {
            "last_speed": lag("actual_speed").over(segment_window),
            "last_reports": lag("n_reports").over(segment_window),
            "last_start": lag("window_start").over(segment_window),
            "usual_speed": avg("actual_speed").over(
                segment_window.rangeBetween(-HOUR, -1)
            ),
        }
    )


def _compute_neighbor_speeds(cells: DataFrame) -> DataFrame:
    """Compute each cell's upstream and downstream mean speeds from the previous window."""
    distance = col("distance")
    distances = sequence(lit(-DOWNSTREAM_SEGMENTS), lit(UPSTREAM_SEGMENTS))
    target_segment = try_add("seg", when(eastbound(), distance).otherwise(-distance))

    def weighted_mean_speed(condition: Column) -> Column:
        weight = when(condition, col("n_reports"))
        return F.sum(weight * col("actual_speed")) / F.sum(weight)

    return (
        cells.withColumn("distance", explode(distances))
        .withColumns(
            {
                "seg": target_segment,
                "window_start": col("window_start") + WINDOW_SECONDS,
            }
        )
        .groupBy(*_CELL_KEYS)
        .agg(
            weighted_mean_speed(distance > 0).alias("upstream_speed"),
            weighted_mean_speed(distance < 0).alias("downstream_speed"),
        )
    )


def _build_features() -> dict[str, Column]:
    context_cols = ("usual_speed", "upstream_speed", "downstream_speed")
    latest_speed = coalesce("last_speed", *context_cols)
    is_fresh = col("last_start") + WINDOW_SECONDS == col("window_start")
    # Let other features carry more weight when the latest speed is stale or based on few reports.
    uncertainty = when(is_fresh, 1 / sqrt("last_reports")).otherwise(1.0)
    return {
        "latest": latest_speed,
        "unknown": latest_speed.isNull(),
        "doubt": uncertainty,
        "doubted_latest": uncertainty * latest_speed,
        **{f"{name}_gap": col(name) - latest_speed for name in context_cols},
        **{
            f"doubted_{name}_gap": uncertainty * (col(name) - latest_speed)
            for name in context_cols
        },
    }


@query
def forecast_segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual five-minute speeds per segment, trained on the first three hours."""
    return forecast_speeds(position_reports(spark, data_dir))
