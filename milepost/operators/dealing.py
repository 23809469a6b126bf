"""Size-based repartitioning: more input produces more partitions rather than larger ones."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame

# This many narrow rows can be sorted or grouped in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition by ``keys`` into partitions of about ``ROWS_PER_TASK`` rows.

    Triggers a count and creates at least one partition per core. Windows, aggregations and joins
    on the same keys need no further shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, ceil(df.count() / ROWS_PER_TASK)), *keys)
