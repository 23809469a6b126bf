"""Cluster vehicles by driving style."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from milepost.catalog import query
from milepost.functions.numbers import divide_truncated
from milepost.functions.predicates import is_valid_flow_reading, present
from milepost.operators.ordering import order_within_keys, sum_before
from milepost.road import FAST_LANE
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

# Minimum reports per vehicle needed for reliable features.
MIN_REPORTS = 10

# A standard deviation at or below this is rounding error, so the feature is treated as constant.
_ROUNDING_TOLERANCE = 1e-11

_FEATURE_COLUMNS = ("mean_speed", "speed_stddev", "fast_lane_share")
_SCALED_FEATURE_COLUMNS = tuple(f"scaled_{feature}" for feature in _FEATURE_COLUMNS)

Centroids = list[list[float]]


def compute_driving_features(reports: DataFrame) -> DataFrame:
    """Compute each vehicle's mean speed, speed standard deviation and fast-lane share.

    The standard deviation uses exact integer sums, so it does not depend on row order.
    """
    speed = col("speed")
    n, total, sum_squares = (
        F.sum(v).cast("decimal(18)") for v in (lit(1), speed, speed * speed)
    )
    variance = (n * sum_squares - total * total).cast("double") / (n * n).cast("double")
    return (
        reports.filter(is_valid_flow_reading() & present("vid"))
        .groupBy("vid")
        .agg(
            count("*").alias("n_reports"),
            avg(speed).alias("mean_speed"),
            sqrt(variance).alias("speed_stddev"),
            avg((col("lane") == FAST_LANE).cast("int")).alias("fast_lane_share"),
        )
        .filter(col("n_reports") >= MIN_REPORTS)
        .drop("n_reports")
    )


def group_by_style(reports: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Assign each vehicle the ``style`` of the centroid nearest to its standardized features.

    K-means can converge to a poor local optimum, so its centroids are compared with those of
    equal-frequency speed bands, and the set with the lower sum of squared distances is used.
    Style 0 is the slowest.
    """
    vehicles = materialize(compute_driving_features(reports), "driving")
    n_vehicles, means, stddevs = vehicles.agg(
        count("*"),
        array(*map(avg, _FEATURE_COLUMNS)),
        array(*map(stddev_pop, _FEATURE_COLUMNS)),
    ).first()
    if n_vehicles == 0:
        return vehicles.withColumn("style", lit(0))
    scaled_df = vehicles.withColumns(
        {
            scaled_col: (
                (col(feature) - mean) / stddev
                if stddev > _ROUNDING_TOLERANCE
                else lit(0.0)
            )
            for scaled_col, feature, mean, stddev in zip(
                _SCALED_FEATURE_COLUMNS, _FEATURE_COLUMNS, means, stddevs
            )
        }
    )
    candidates = [
        _fit_kmeans_centroids(scaled_df, n_clusters, seed),
        _compute_band_centroids(scaled_df, n_clusters, n_vehicles),
    ]
    costs = scaled_df.agg(
        *(F.sum(_nearest_centroid(centroids)["distance"]) for centroids in candidates)
    ).first()
    _, best_centroids = min(zip(costs, candidates))
    return scaled_df.select(
        *vehicles.columns,
        _nearest_centroid(sorted(best_centroids))["style"].alias("style"),
    )


def _fit_kmeans_centroids(
    scaled_df: DataFrame, n_clusters: int, seed: int
) -> Centroids:
    vectors = scaled_df.select(
        array_to_vector(array(*_SCALED_FEATURE_COLUMNS)).alias("features")
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.01).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _compute_band_centroids(
    scaled_df: DataFrame, n_clusters: int, n_vehicles: int
) -> Centroids:
    by_speed = order_within_keys(scaled_df, keys=[], order=["mean_speed", "vid"])
    ranked = by_speed.scan(n_slower=sum_before(lit(1))).rows()
    bands = ranked.groupBy(
        divide_truncated(col("n_slower") * n_clusters, lit(n_vehicles))
    )
    return [
        centroid
        for _, centroid in bands.agg(
            array(*map(avg, _SCALED_FEATURE_COLUMNS))
        ).collect()
    ]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's index (``style``) and squared ``distance``."""

    def build_candidate(style: int, centroid: list[float]) -> Column:
        distance = sum(
            (col(scaled_col) - value) ** 2
            for scaled_col, value in zip(_SCALED_FEATURE_COLUMNS, centroid)
        )
        return struct(distance.alias("distance"), lit(style).alias("style"))

    return array_min(array(*(build_candidate(*item) for item in enumerate(centroids))))


@query
def cluster_driving_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles clustered into four styles by mean speed, speed variability and fast-lane share."""
    return group_by_style(position_reports(spark, data_dir))
