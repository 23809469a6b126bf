"""Skew-resistant window functions over the preceding or following rows of a key.

A standard window function sorts all rows of a key in one task, which fails when a default vehicle
id accounts for a large share of the feed. This module detects skewed keys by sampling. All other
keys use a standard window, with one shuffle and one sort. Rows with skewed keys are materialized
once and range-partitioned into chunks of similar size, and windows run within each chunk. Values
from other chunks come from a broadcast summary with one row per chunk. Results are exact for any
choice of chunk boundaries.

Boundaries are computed up front, so a retried task assigns each row to the same chunk.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from milepost.sources.scratch import materialize

PIECES_PER_TASK = 8
SAMPLES_PER_PIECE = 50

# Caps the size of the sample, boundaries and summaries regardless of input size.
MAX_CHUNKS = 16_384


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding or following rows of a key.

    ``over_rows`` evaluates it over an ordered window. ``over_piece`` computes the partial aggregate
    for a whole chunk, given each row's sort key. ``with_other_pieces`` merges a row's result within
    its chunk with the result of ``over_rows`` across the other chunks.
    """

    value: Column
    over_rows: Callable[[Column, WindowSpec], Column]
    over_piece: Callable[[Column, Column], Column]
    with_other_pieces: Callable[[Column, Column], Column] = coalesce
    looks_ahead: bool = False
    counts_rows: bool = False


def previous(value: Column) -> WindowAggregate:
    """Return the previous row's value. Faster than :func:`last_before`, but it must be non-null."""
    return WindowAggregate(
        value,
        over_rows=lambda column, window: lag(column).over(window),
        over_piece=max_by,
    )


def last_before(value: Column) -> WindowAggregate:
    """Return the last non-null value in the preceding rows."""
    return WindowAggregate(
        value,
        over_rows=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        over_piece=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
    )


def first_after(value: Column) -> WindowAggregate:
    """Return the first non-null value in the following rows."""
    return replace(
        last_before(value),
        over_piece=lambda column, sort_key: min_by(
            column, when(column.isNotNull(), sort_key)
        ),
        looks_ahead=True,
    )


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum over the preceding rows."""
    return WindowAggregate(
        value,
        over_rows=lambda column, window: F.max(column).over(_preceding_frame(window)),
        over_piece=lambda column, _: F.max(column),
        with_other_pieces=greatest,
    )


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return WindowAggregate(
        value,
        over_rows=lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_frame(window))
        ),
        over_piece=lambda column, _: F.sum(column),
        with_other_pieces=lambda local_sum, offset: local_sum + zeroifnull(offset),
        counts_rows=True,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered per key, with skewed keys split out. Created by :func:`order_within_keys`."""

    ordinary: DataFrame
    crowded: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_copies: bool = True

    @property
    def is_cut(self) -> bool:
        """Whether any key was skewed enough to be split into chunks."""
        return self.crowded is not None

    @property
    def frame(self) -> DataFrame:
        """All rows. If any key was split, includes a ``_piece`` chunk id, null for other keys."""
        if not self.is_cut:
            return self.ordinary
        return self.ordinary.unionByName(self.crowded, allowMissingColumns=True)

    def scan(self, **folds: WindowAggregate) -> OrderedRows:
        """Add one column per window aggregate. Chained scans can use them and reuse the shuffle."""
        if self.has_copies and any(fold.counts_rows for fold in folds.values()):
            return self.scan().scan(**folds)
        unskewed = self._scan_within(self.ordinary, self.keys, folds)
        skewed = self.crowded
        if self.is_cut:
            skewed = self._scan_within(skewed, (*self.keys, "_piece"), folds)
            skewed = self._add_other_pieces(skewed, folds) if folds else skewed
        return replace(self, ordinary=unskewed, crowded=skewed, has_copies=False)

    def rows(self) -> DataFrame:
        """Return the scanned rows without the internal chunk id."""
        return self.frame.drop("_piece")

    def _scan_within(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        folds: dict[str, WindowAggregate],
    ) -> DataFrame:
        agg_cols = {
            name: _apply_over_window(fold, fold.value, partition_cols, self.order)
            for name, fold in folds.items()
        }
        is_duplicate = (
            self._repeats_previous_row(partition_cols)
            if self.has_copies
            else lit(False)
        )
        flagged = df.withColumns({**agg_cols, "_is_copy": is_duplicate})
        return flagged.filter(~col("_is_copy")).drop("_is_copy")

    def _repeats_previous_row(self, partition_cols: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        unchanged = (
            lag(name).over(window).eqNullSafe(col(name)) for name in self.order
        )
        return reduce(operator.and_, unchanged)

    def _add_other_pieces(
        self, scanned: DataFrame, folds: dict[str, WindowAggregate]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = self.crowded.groupBy(*self.keys, "_piece").agg(
            *(
                fold.over_piece(fold.value, sort_key).alias(name)
                for name, fold in folds.items()
            )
        )
        cross_chunk_aggs = summaries.select(
            *self.keys,
            "_piece",
            *(
                _apply_over_window(fold, col(name), self.keys, ["_piece"]).alias(
                    f"_beyond_{name}"
                )
                for name, fold in folds.items()
            ),
        )
        merged_cols = {
            name: fold.with_other_pieces(col(name), col(f"_beyond_{name}"))
            for name, fold in folds.items()
        }
        joined = scanned.join(
            broadcast(cross_chunk_aggs), [*self.keys, "_piece"], "left"
        )
        return joined.withColumns(merged_cols).select(*scanned.columns)


def order_within_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedRows:
    """Prepare to scan each key's rows in ascending ``order``; empty ``keys`` gives a global order.

    Key and order columns must not be null. Rows that match on all of them are duplicates, and a
    scan keeps only one. The input is counted and sampled, so materialize it first if it is
    expensive to compute.
    """
    # Sorting is fastest with the most selective key first, and callers list it last.
    keys, order = tuple(reversed(keys)), tuple(order)
    boundaries = _find_chunk_boundaries(df, keys, order)
    if boundaries is None:
        return OrderedRows(df, None, keys, order)
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    if keys:
        unskewed = df.join(broadcast(boundaries_df), list(keys), "left_anti").select(
            *df.columns
        )
        skewed = df.join(broadcast(boundaries_df), list(keys))
    else:
        unskewed = df.limit(0)
        skewed = df.withColumn("_cuts", boundaries_df.scalar())
    chunk_id = count_boundaries_passed(
        "_cuts", order, most_cuts=max(map(len, boundaries["_cuts"]))
    )
    chunked = skewed.withColumn("_piece", chunk_id).drop("_cuts")
    if any(
        a == b
        for key_boundaries in boundaries["_cuts"].to_pylist()
        for a, b in pairwise(key_boundaries)
    ):
        # Duplicates of one row fill a chunk. No boundary can split them, so deduplicate map-side.
        chunked = chunked.dropDuplicates([*keys, "_piece", *order])
    return OrderedRows(unskewed, materialize(chunked, "crowded"), keys, order)


def count_boundaries_passed(
    boundaries_col: str, order: Sequence[str], most_cuts: int
) -> Column:
    """Count the boundaries at or before a row's sort key by binary search of a sorted array."""

    def advance(index: Column, stride: Column) -> Column:
        reached = get(boundaries_col, index + stride - 1) <= struct(*order)
        return when(reached, index + stride).otherwise(index)

    strides = lit([2**bit for bit in reversed(range(most_cuts.bit_length()))])
    return aggregate(strides, lit(0), advance)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_over_window(
    fold: WindowAggregate, value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    direction = desc if fold.looks_ahead else asc
    return fold.over_rows(
        value, Window.partitionBy(*keys).orderBy(*map(direction, order))
    )


def _find_chunk_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return sampled boundaries for each key that fills a chunk, or None if no key does."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(n_partitions * PIECES_PER_TASK, MAX_CHUNKS) * SAMPLES_PER_PIECE
    n_rows = df.count()
    if n_rows < SAMPLES_PER_PIECE:
        return None
    sort_keys = sort_array(collect_list(struct(*order)))
    evenly_spaced = F.filter(
        sort_keys, lambda _, index: (index + 1) % SAMPLES_PER_PIECE == 0
    )
    boundaries = (
        df.sample(min(1.0, sample_size / n_rows), seed=0)
        .groupBy(*keys)
        .agg(evenly_spaced.alias("_cuts"))
        .filter(size("_cuts") > 0)
        .toArrow()
    )
    return boundaries if boundaries.num_rows else None
