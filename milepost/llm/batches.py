"""Helpers for processing columns with NumPy in size-limited Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Bounds memory use per task, since intermediate arrays are a few dozen times the input size.
SLICE_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def split_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Halve batches, preserving order, until each fits in ``SLICE_BYTES`` or has a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            middle = len(batch) // 2
            yield from split_batches([batch.slice(0, middle), batch.slice(middle)])
        elif len(batch):
            yield batch


def map_slices(
    column: Column, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, one size-limited slice at a time."""

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, split_batches(arrays))

    return arrow_udf(apply_to_slices, from_arrow_type(return_type))(column)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
