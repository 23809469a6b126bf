"""Linear regression of segment speed on traffic density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, regr_slope, var_pop, when

from milepost.catalog import query
from milepost.functions.predicates import present
from milepost.functions.times import MINUTE
from milepost.operators.cells import aggregate_flow_cells
from milepost.sources.tables import position_reports


def fit_speed_to_density(reports: DataFrame) -> DataFrame:
    """Fit an OLS regression of segment mean speed on vehicles per minute for each carriageway.

    The coefficients are null if density is constant, and ``r_squared`` is also null if speed is.
    The fits use aggregate functions, so all carriageways are fitted in one pass without collecting
    any carriageway's rows into a single task.
    """
    density = count_distinct("vid").alias("density")
    cells = aggregate_flow_cells(reports.filter(present("vid")), MINUTE, density)
    slope = when(_varies("mean_speed"), regr_slope("mean_speed", "density")).otherwise(
        0.0
    )
    slope = when(_varies("density"), slope)
    r_squared = slope**2 * var_pop("density") / var_pop("mean_speed")
    return cells.groupBy("xway", "dir").agg(
        count("*").alias("n_cells"),
        slope.alias("slope"),
        (avg("mean_speed") - slope * avg("density")).alias("intercept"),
        when(_varies("mean_speed"), r_squared).alias("r_squared"),
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


@query
def fit_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the speed-density relationship for each expressway and direction."""
    return fit_speed_to_density(position_reports(spark, data_dir))
