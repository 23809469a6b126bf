"""Connected-component labelling of grid cells, for regions of any size.

The grid is partitioned into fixed-size tiles that overlap by one cell, and each tile is labelled
independently. A cell in an overlap gets a label from every tile that contains it, and those labels
are then merged using joins. No task holds more than one tile at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from milepost.sources.scratch import materialize

# Tiles have sides of 2**8 cells, plus the overlap.
TILE_BITS = 8


def label_regions(cells: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Add a ``region`` label for each key's connected cells, including diagonals (8-connectivity).

    ``x`` and ``y`` are integer coordinates; there must be at most one row per key and position.
    """
    tiled = materialize(_label_within_tiles(cells, keys, x, y), "tiles")
    labelled = tiled.withColumn("region", struct(*keys, "_tile_x", "_tile_y", "_label"))
    in_primary_tile = (col("_tile_x") == _tile_id(x)) & (col("_tile_y") == _tile_id(y))
    primary_cells = labelled.filter(in_primary_tile).select(*cells.columns, "region")
    halo_cells = labelled.filter(~in_primary_tile).select(
        *keys, x, y, col("region").alias("other")
    )

    merged = _merge_labels(
        primary_cells.join(halo_cells, [*keys, x, y]).select("region", "other")
    )
    final_region = coalesce("merged_into", "region").alias("region")
    return primary_cells.join(merged, "region", "left").select(
        *cells.columns, final_region
    )


def _tile_id(coordinate: str | Column) -> Column:
    return shiftright(coordinate, TILE_BITS)


def _explode_tile_ids(coordinate: str) -> Column:
    position = col(coordinate).cast("bigint")
    return explode(sequence(_tile_id(position), _tile_id(position + 1)))


def _label_within_tiles(
    cells: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    def label_tile(tile: pa.Table) -> pa.Table:
        """Propagate the minimum neighbor label, with pointer jumping, until convergence."""
        xs, ys = (tile[name].to_numpy() for name in (x, y))
        xs, ys = xs - xs.min() + 1, ys - ys.min() + 1
        labels = np.arange(tile.num_rows)
        grid = np.full((xs.max() + 2, ys.max() + 2), tile.num_rows)
        while True:
            grid[xs, ys] = labels
            neighbor_labels = [
                grid[xs + dx, ys + dy] for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            ]
            new_labels = labels[np.min(neighbor_labels, axis=0)]
            if np.array_equal(new_labels, labels):
                return tile.append_column("_label", pa.array(labels, pa.int64()))
            labels = new_labels

    tiled = cells.withColumn("_tile_x", _explode_tile_ids(x)).withColumn(
        "_tile_y", _explode_tile_ids(y)
    )
    schema = f"{tiled.schema.toDDL()}, _label bigint"
    return tiled.groupBy(*keys, "_tile_x", "_tile_y").applyInArrow(label_tile, schema)


def _merge_labels(edges: DataFrame) -> DataFrame:
    """Map each ``region`` in ``edges`` to its component's canonical label, ``merged_into``.

    Each iteration maps every label to the one with the lowest hash among itself and its neighbors.
    Reseeding the hash each time removes a constant fraction of the labels on average, so the
    iteration count is logarithmic in the number of labels, even for a chain.
    """
    edges = materialize(edges.distinct(), "links")
    merged = (
        _symmetrize_edges(edges)
        .select("region", col("region").alias("merged_into"))
        .distinct()
    )
    for iteration in count():
        if edges.isEmpty():
            return merged
        mapping = _choose_label_mapping(edges, seed=iteration)
        merged = materialize(
            _apply_label_mapping(merged, "merged_into", mapping), "labels"
        )
        relabelled = _apply_label_mapping(
            _apply_label_mapping(edges, "region", mapping), "other", mapping
        )
        edges = materialize(
            relabelled.filter(col("region") != col("other")).distinct(), "links"
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("region", "other").union(edges.select("other", "region"))


def _choose_label_mapping(edges: DataFrame, seed: int) -> DataFrame:
    candidates = _symmetrize_edges(edges).select(
        col("region").alias("_from"), explode(array("region", "other")).alias("_to")
    )
    hash_priority = struct(xxhash64("_to", lit(seed)), "_to")
    return candidates.groupBy("_from").agg(min_by("_to", hash_priority).alias("_to"))


def _apply_label_mapping(
    df: DataFrame, label_col: str, mapping: DataFrame
) -> DataFrame:
    joined = df.withColumnRenamed(label_col, "_from").join(mapping, "_from", "left")
    return joined.withColumn(label_col, coalesce("_to", "_from")).select(*df.columns)
