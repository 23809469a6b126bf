"""Integer arithmetic. Speeds are summed as 64-bit integers and their means are truncated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, xxhash64


def divide_truncated(dividend: str | Column, divisor: str | Column) -> Column:
    """Divide integers, truncating toward zero: -7 divided by 2 is -3."""
    return call_function("div", dividend, divisor)


def mean_of_totals(
    total: str | Column = "speed_sum", count: str | Column = "n_reports"
) -> Column:
    """Compute the truncated mean from a pre-aggregated sum and count."""
    return divide_truncated(total, count).cast("int")


def truncated_mean(column: str = "speed") -> Column:
    """Aggregate non-null values to their mean, truncated toward zero, or null if there are none."""
    return mean_of_totals(F.sum(column), F.count(column))


def hash_bucket(num_buckets: int, *columns: str | Column) -> Column:
    """Hash the columns to a bucket in ``[0, num_buckets)`` that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
