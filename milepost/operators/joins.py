"""Equi-joins that check table size before broadcasting and fall back to a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    when,
)

from milepost.functions.numbers import hash_bucket
from milepost.sources.scratch import materialize

# Broadcast threshold in values (rows times numeric columns): 32 MB of data.
MAX_BROADCAST_VALUES = 4_000_000

# Number of salt buckets used to distribute a grid's series across tasks.
NUM_SALTS = 32

# Range joins bin values into blocks of size 2**0, 2**8, 2**16 or 2**24.
_BLOCK_BITS = (0, 8, 16, 24)
_MAX_BLOCKS_PER_RANGE = 256


def fits_broadcast(rows: DataFrame, n_rows: int | None = None) -> bool:
    """Return whether a table of numeric columns is small enough to broadcast.

    Triggers a count unless ``n_rows`` is given.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return n_rows * len(rows.columns) <= MAX_BROADCAST_VALUES


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_table_rows: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a numeric lookup table that has few rows per key.

    The table is counted unless ``n_table_rows`` is given, so materialize it if it is expensive to
    compute. A small table is broadcast. Otherwise both sides are shuffled once, and adaptive query
    execution splits the skewed partitions of ``rows``, replicating only the matching partitions of
    the table.
    """
    can_broadcast = fits_broadcast(table, n_table_rows)
    return rows.join(broadcast(table) if can_broadcast else table, list(keys), how)


def filter_by_candidates(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``candidates``, which is materialized once."""
    return look_up(
        rows, materialize(candidates, "candidates"), candidates.columns, "left_semi"
    )


def join_ranges(
    rows: DataFrame, ranges: DataFrame, point: str, low: str, high: str
) -> DataFrame:
    """Join batch or streaming ``rows`` to every range where ``low <= point <= high``.

    All three columns are 32-bit integers. Each range is exploded into the few blocks it overlaps,
    with larger blocks for wider ranges, which turns the range join into a hash join. The overall
    bounds of the ranges are applied as a scan filter.
    """
    width = col(high).cast("bigint") - col(low)
    block_bits = coalesce(
        *(when(width < _MAX_BLOCKS_PER_RANGE << b, b) for b in _BLOCK_BITS)
    )
    blocks = (
        ranges.filter(width >= 0)
        .withColumn("_bits", block_bits)
        .withColumn("_block", explode(sequence(_block_id(low), _block_id(high))))
    )
    stats_aggs = collect_set("_bits"), F.min(low), F.max(high), count("*")
    distinct_bits, min_low, max_high, n_blocks = blocks.agg(*stats_aggs).first()
    if n_blocks * len(blocks.columns) <= MAX_BROADCAST_VALUES:
        blocks = broadcast(blocks)
    return (
        rows.filter(col(point).between(lit(min_low), lit(max_high)))
        .withColumn("_bits", explode(lit(distinct_bits or [0])))
        .withColumn("_block", _block_id(point))
        .join(blocks, ["_bits", "_block"])
        .filter(col(point).between(col(low), col(high)))
        .drop("_bits", "_block")
    )


def fill_grid(
    cells: DataFrame, series_keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Fill gaps so that every series has a row for every ``window_start`` in the input.

    Added rows have zero in ``count_cols`` and null in other columns. The work is proportional to
    the output size and distributed by series. The input is read three times, so materialize it.
    """
    all_series = cells.select(
        *series_keys, hash_bucket(NUM_SALTS, *series_keys).alias("_salt")
    ).distinct()
    all_windows = (
        cells.select("window_start").distinct().withColumn("_salt", _explode_salts())
    )
    grid = all_series.join(all_windows, "_salt").drop("_salt")
    return grid.join(cells, [*series_keys, "window_start"], "left").fillna(
        0, list(count_cols)
    )


def _explode_salts() -> Column:
    return explode(sequence(lit(0), lit(NUM_SALTS - 1)))


def _block_id(value_col: str) -> Column:
    return call_function("shiftright", col(value_col), col("_bits"))
