"""Forward as-of join from vehicle events to the vehicle's next exit report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from milepost.operators.ordering import first_after, order_within_keys


def with_next_exit(
    events: DataFrame,
    exits: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    identity: str,
    seconds_later: tuple[int, int],
) -> DataFrame:
    """Add ``exit_time`` and ``exit_seg`` of the earliest exit report within ``seconds_later``.

    The range is inclusive, ties are broken by lowest ``report_id``, and both columns are null if
    there is no match. Events are deduplicated on ``keys``, ``time`` and ``identity``.

    Events and exits are unioned and sorted per key instead of joined, so the work stays linear
    when many vehicles share an id.
    """
    min_offset, max_offset = seconds_later
    tagged_events = events.withColumns(
        {"_at": col(time) + min_offset, "_is_exit": lit(False), "_id": col(identity)}
    )
    tagged_exits = exits.select(
        *keys,
        col("time_s").alias("_at"),
        lit(True).alias("_is_exit"),
        col("report_id").alias("_id"),
        col("seg").alias("_seg"),
    )
    exit_struct = when(col("_is_exit"), struct("_at", "_seg"))
    combined = tagged_events.unionByName(tagged_exits, allowMissingColumns=True)
    scanned = order_within_keys(combined, keys, ["_at", "_is_exit", "_id"]).scan(
        _next=first_after(exit_struct)
    )
    match = when(col("_next._at") - col(time) <= max_offset, col("_next"))
    return (
        scanned.rows()
        .filter(~col("_is_exit"))
        .select(
            *events.columns,
            match["_at"].alias("exit_time"),
            match["_seg"].alias("exit_seg"),
        )
    )
