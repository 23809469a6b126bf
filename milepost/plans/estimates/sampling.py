"""Vehicle-level sampling, for testing settings without distorting per-vehicle averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from milepost.catalog import query
from milepost.functions.predicates import present
from milepost.sources.tables import position_reports


def draw_vehicles(reports: DataFrame, share: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all reports for a pseudorandom fraction of the vehicles.

    Sampling hashes the vehicle id with the seed, so a vehicle's inclusion is stable across runs
    and as the table grows. No shuffle is needed.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    normalized_hash = shiftrightunsigned(xxhash64("vid", lit(seed)), 11) / 2**53
    return reports.filter(present("vid") & (normalized_hash < share))


@query
def sample_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports for a deterministic 10 percent sample of the vehicles."""
    return draw_vehicles(position_reports(spark, data_dir))
