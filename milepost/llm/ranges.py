"""Deterministic range partitioning into ranges of roughly equal weight.

Spark's built-in range partitioning draws a new sample on each run. Here rows are sampled by key
hash, so the boundaries depend only on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from milepost.operators.ordering import count_boundaries_passed

# Bounds the sample size and the number of boundaries. Past this limit, ranges grow larger instead.
MAX_RANGES = 16_384

_SAMPLES_PER_RANGE = 32


def compute_range_boundaries(
    df: DataFrame, sort_cols: Sequence[str], weight: Column, range_weight: int
) -> pa.Table:
    """Return the ascending keys at which a new range starts. Rows with equal keys share a range."""
    total_weight = df.agg(F.sum(weight)).first()[0] or 0
    interval = max(
        1, max(range_weight, total_weight // MAX_RANGES) // _SAMPLES_PER_RANGE
    )
    sample_counts = floor(
        (pmod(xxhash64(*sort_cols), lit(interval)) + weight) / interval
    )
    sample = (
        df.filter(sample_counts > 0)
        .groupBy(*sort_cols)
        .agg(F.sum(sample_counts).alias("_draws"))
        .toArrow()
    )
    sample = sample.sort_by(
        [(name, "ascending") for name in sort_cols], null_placement="at_start"
    )
    sample_counts = sample["_draws"].to_numpy()
    range_ids = (sample_counts.cumsum() - sample_counts) // _SAMPLES_PER_RANGE
    return sample.select(sort_cols).slice(1).filter(range_ids[1:] > range_ids[:-1])


def with_range_id(
    df: DataFrame, sort_cols: Sequence[str], boundaries: pa.Table, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of boundaries at or before each key, using binary search."""
    if not boundaries.num_rows:
        return df.withColumn(output_col, lit(0))
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    boundary_array = boundaries_df.agg(
        sort_array(collect_list(struct(*sort_cols)))
    ).scalar()
    range_id = count_boundaries_passed("_cuts", sort_cols, boundaries.num_rows)
    return (
        df.withColumn("_cuts", boundary_array)
        .withColumn(output_col, range_id)
        .drop("_cuts")
    )
