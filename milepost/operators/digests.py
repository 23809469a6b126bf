"""Content checksums for comparing tables across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64


def table_digest(df: DataFrame) -> str:
    """Return a hex digest of all rows that is independent of row order and partitioning."""
    # Hashing the columns directly would skip nulls, so (1, null) and (null, 1) would collide.
    hashes = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    return f"{int(df.agg(F.sum(hashes)).first()[0] or 0) % 2**64:016x}"
