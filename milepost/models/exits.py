"""Forecast each expressway's exit-lane report count for the next 15 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    pmod,
    when,
)

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, present
from milepost.functions.times import MINUTE
from milepost.models.training import TRAIN_BEFORE, predict_linear, split_train_test
from milepost.operators.joins import fill_grid
from milepost.operators.windows import per_window
from milepost.road import ENTRY_LANE
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

WINDOW_SECONDS = 15 * MINUTE


def forecast_exits(reports: DataFrame, train_before: int = TRAIN_BEFORE) -> DataFrame:
    """Train on windows that start before ``train_before`` and predict exit counts for the rest.

    Exits depend on the traffic already on the road, so the linear model uses the vehicle count at
    the start of the window, the previous window's entries and exits, and the historical mean exits.
    """
    in_last_minute = pmod("time_s", lit(WINDOW_SECONDS)) >= WINDOW_SECONDS - MINUTE
    counts = per_window(
        reports.filter(present("time_s", "xway")), WINDOW_SECONDS, "xway"
    ).agg(
        count_if(in_exit_lane()).alias("actual_exits"),
        count_if(col("lane") == ENTRY_LANE).alias("entries"),
        count_distinct(when(in_last_minute, col("vid"))).alias("closing_vehicles"),
        count_if(in_last_minute).alias("closing_reports"),
    )
    count_cols = ("actual_exits", "entries", "closing_vehicles", "closing_reports")
    counts = materialize(counts, "ramp-counts")
    dataset = fill_grid(counts, ["xway"], count_cols)

    xway_window = Window.partitionBy("xway").orderBy("window_start")
    history_window = xway_window.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        "usual_exits": avg("actual_exits").over(history_window),
        **{f"previous_{name}": lag(name).over(xway_window) for name in count_cols},
    }
    passthrough_cols = ["xway", "window_start", "actual_exits"]
    is_training = col("window_start") < train_before
    train_df, test_df = split_train_test(
        dataset, passthrough_cols, features, is_training
    )
    # Zero-filled rows for expressways first seen after the cutoff would leak future data.
    train_df = train_df.join(counts.filter(is_training), "xway", "left_semi")
    predicted = greatest("prediction", lit(0.0)).alias("predicted_exits")
    return predict_linear(train_df, test_df, "actual_exits").select(
        *passthrough_cols, predicted
    )


@query
def forecast_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual exit reports per 15-minute window, trained on the first three hours."""
    return forecast_exits(position_reports(spark, data_dir))
