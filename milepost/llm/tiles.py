"""Tiled pairwise comparison within groups of any size, with bounded tasks and no pair table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from milepost.sources.scratch import materialize


def plan_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Plan how to split each ``group`` that spans more than one ``component`` into blocks.

    The largest component by weight, ``major``, gets dedicated blocks that need not be compared with
    each other, so a skewed group of mostly duplicates takes linear time. The total ``weight`` of
    each block is about ``block_weight``, and a small group is a single block.
    """
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_weights = component_weights.groupBy("group").agg(
        max_by("component", "weight").alias("major"),
        F.max("weight").alias("heaviest"),
        F.sum("weight").alias("total"),
    )
    major_weight = col("heaviest")
    total = col("total")
    minor_blocks = ceil((total - major_weight) / block_weight)
    major_blocks = when(
        total > block_weight, ceil(major_weight / block_weight)
    ).otherwise(0)
    plan = group_weights.filter(major_weight < total).select(
        "group",
        "major",
        minor_blocks.alias("minor_blocks"),
        major_blocks.alias("major_blocks"),
    )
    return materialize(plan, "blocks")


def group_into_tiles(members_with_plan: DataFrame, key: str) -> GroupedData:
    """Group members, already joined with their block plan, into tiles (pairs of blocks).

    Any two members of a group that belong to different components share a tile.
    """
    n_minor = col("minor_blocks")
    n_major = col("major_blocks")
    key_hash = xxhash64(key)
    in_major_block = (col("component") == col("major")) & (n_major > 0)
    block = when(in_major_block, n_minor + pmod(key_hash, n_major)).otherwise(
        pmod(key_hash, n_minor)
    )
    partner_blocks = sequence(
        lit(0), when(in_major_block, n_minor).otherwise(n_minor + n_major) - 1
    )
    return (
        members_with_plan.withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "major", "minor_blocks", "major_blocks")
        .groupBy("group", "low", "high")
    )


def get_block_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks; identical if a block is paired with itself."""
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    return low, high
