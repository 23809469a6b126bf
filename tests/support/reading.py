"""Helpers for counting the rows a job reads."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``counter`` each time a row is read."""

    def count_row() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(count_row, "boolean").asNondeterministic()())


@contextmanager
def rows_read(
    spark: SparkSession, target: type, method_name: str
) -> Iterator[Accumulator]:
    """Count the rows read from the DataFrames that a method returns, across all scans."""
    original = getattr(target, method_name)
    counter = spark.sparkContext.accumulator(0)
    with patch.object(
        target, method_name, lambda *args: with_read_counter(original(*args), counter)
    ):
        yield counter
