"""Helpers for counting the rows a job writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq


@contextmanager
def rows_written(folder: Path) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the row count of each new Parquet file under ``folder``."""
    existing = set(folder.rglob("*.parquet"))
    counts = []
    yield counts
    counts += [
        pq.read_metadata(file).num_rows
        for file in set(folder.rglob("*.parquet")) - existing
    ]
