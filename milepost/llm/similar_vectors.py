"""Group near-duplicate embeddings using a product-quantised index and exact reranking.

Identical vectors are deduplicated first. Each distinct vector is assigned to an inverted list and
probes its nearest lists, using lookup tables to compute its distance to every code. Candidates that
could meet the threshold, allowing for reconstruction error, are reranked by exact cosine
similarity. A pair is therefore missed only if neither vector probes the other's list.

Neighbouring lists within a label form a shard, and a vector is replicated once per shard it probes.
Oversized shards are split into tiles, which return counts and spanning edges instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from milepost.llm.batches import split_batches
from milepost.llm.quantizer import (
    InvertedLists,
    Quantizer,
    fit_quantizer,
    estimate_probe_count,
)
from milepost.operators.components import (
    connected_components,
    union_roots,
    with_component,
)
from milepost.operators.joins import fits_broadcast, look_up
from milepost.operators.ordering import count_boundaries_passed
from milepost.sources.scratch import materialize

_INDEX_SCHEMA = "width int, probes array<int>, code array<tinyint>, error float"
_LINK_SCHEMA = "node bigint, other bigint, n_links bigint"

# One in this many sampled vectors is held out from training to measure recall.
_HELD_OUT = 16

# Indexed vectors are replicated per query block, and queries per block of indexed vectors.
# To limit replication, query blocks are larger and shards are sized with headroom.
_QUERIES_PER_INDEXED_VECTOR = 8
_SHARD_FILL = 0.75

# A vector weighs one unit per this many dimensions, so blocks hold fewer high-dimensional vectors.
_DIMENSIONS_PER_UNIT = 256

# Allows for rounding error in single-precision distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class VectorIndexConfig:
    """Settings for building and searching the vector index.

    The index is trained on at most ``sample_size`` distinct vectors, sampled by hash, then stores
    all n vectors in about sqrt(n) lists. Each vector probes ``min_probes`` lists, or more if needed
    to reach ``recall`` for pairs exactly at the threshold. A task compares up to about
    ``block_size`` indexed vectors with up to eight times as many queries, and fewer of both if they
    have more than 256 dimensions.
    """

    recall: float = 0.995
    min_probes: int = 16
    subspace_width: int = 4
    sample_size: int = 32_768
    block_size: int = 8192

    def __post_init__(self) -> None:
        sizes = self.min_probes, self.subspace_width, self.sample_size, self.block_size
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(f"sizes must be positive, and the recall a share: {self}")


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    index: VectorIndexConfig = VectorIndexConfig(),
) -> DataFrame:
    """Link rows of ``vec_id``, ``embedding`` and ``label`` by cosine similarity within each label.

    For each row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (true for that id).

    A row has no links if its id, label or vector is null, or if the vector is empty, zero, or has a
    null or non-finite element. Vectors of different dimensions are not compared. ``min_cosine`` is
    inclusive, and duplicate rows link to each other. Other columns are ignored, and empty input
    gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"{min_cosine} is not a cosine")
    keyed = _with_group_and_key(vectors)
    distinct = keyed.where("key IS NOT NULL").groupBy("key", "group")
    distinct = materialize(
        distinct.agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        ),
        "vectors",
    )
    links = materialize(_search(distinct.drop("key"), min_cosine, index), "found")
    components = connected_components(links.where("node != other"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("beyond"))
    assignments = (
        with_component(
            distinct.select("key", "node", "copies"), "node", components, "component"
        )
        .join(degrees, "node", "left")
        .select("key", "component", expr("copies - 1 + zeroifnull(beyond) AS n_links"))
    )
    component = coalesce("component", "vec_id")
    return keyed.join(materialize(assignments, "verdicts"), "key", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_group_and_key(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``group`` and a deduplication ``key`` that is null for invalid rows."""
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
    )
    key_cols = "label", "embedding"
    key = struct(xxhash64(*key_cols), xxhash64(lit(1), *key_cols))
    return vectors.select(
        col("vec_id").cast("bigint"),
        "embedding",
        xxhash64("label", F.size("embedding")).alias("group"),
        when(is_valid, key).alias("key"),
    )


def _search(
    vectors: DataFrame, min_cosine: float, index: VectorIndexConfig
) -> DataFrame:
    if not (n_vectors := vectors.count()):
        return vectors.sparkSession.createDataFrame([], _LINK_SCHEMA)
    sample = _sample_unit_vectors(vectors, n_vectors, index.sample_size)
    held_out, train = np.split(sample, [len(sample) // _HELD_OUT])
    quantizer = fit_quantizer(train, isqrt(n_vectors), index.subspace_width)
    n_probes = estimate_probe_count(
        quantizer, held_out, min_cosine, index.recall, index.min_probes
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            dims = pc.list_value_length(batch["embedding"])
            for dim in dims.unique():
                yield _index_batch(
                    batch.filter(pc.equal(dims, dim)), quantizer, n_probes
                )

    indexed = vectors.mapInArrow(
        index_partition, f"{vectors.schema.toDDL()}, {_INDEX_SCHEMA}"
    )
    replicas = _replicate_to_shards(
        materialize(indexed, "index"), quantizer.n_lists, index.block_size
    )
    tiles = _in_tiles(replicas, index.block_size)
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, quantizer, min_cosine), _LINK_SCHEMA
    )


def _sample_unit_vectors(vectors: DataFrame, n_vectors: int, size: int) -> np.ndarray:
    """Sample and L2-normalise up to ``size`` vectors of the most common dimension."""
    bucket = pmod(xxhash64("node"), lit(n_vectors))
    candidates = vectors.where(bucket < 2 * size).orderBy(bucket, "node")
    sample = candidates.limit(size).select("embedding").toArrow()[0].combine_chunks()
    dims = pc.list_value_length(sample)
    return _l2_normalise(sample.filter(pc.equal(dims, pc.mode(dims)[0]["mode"])))


def _index_batch(
    batch: pa.RecordBatch, quantizer: Quantizer, n_probes: int
) -> pa.RecordBatch:
    unit_vectors = _l2_normalise(batch["embedding"])
    lists = quantizer.nearest_lists(unit_vectors, n_probes)
    codes, errors = quantizer.encode(unit_vectors, lists[:, 0])
    return (
        batch.append_column("width", pc.list_value_length(batch["embedding"]))
        .append_column("probes", pa.array(list(lists)))
        .append_column("code", pa.array(list(codes.view(np.int8))))
        .append_column("error", pa.array(errors))
    )


def _replicate_to_shards(
    indexed: DataFrame, n_lists: int, block_size: int
) -> DataFrame:
    """Replicate each vector to every ``shard`` that it probes.

    Only the primary replica (``is_home``) is complete. The others have a null code, and their
    ``probes`` are pruned to the vector's assigned list and the lists in that shard.
    """
    shards = transform(
        "probes", lambda n: count_boundaries_passed("cuts", [n.alias("list")], n_lists)
    )
    is_primary = col("shard") == col("shards")[0]

    def is_probe_needed(_: Column, position: Column) -> Column:
        return is_primary | (position == 0) | (get("shards", position) == col("shard"))

    return (
        indexed.join(_compute_shard_boundaries(indexed, block_size), "group")
        .withColumn("shards", shards)
        .withColumn("shard", explode(array_distinct("shards")))
        .withColumn("is_home", is_primary)
        .withColumn("probes", F.filter("probes", is_probe_needed))
        .withColumn("code", when(is_primary, col("code")))
        .drop("cuts", "shards")
    )


def _compute_shard_boundaries(indexed: DataFrame, block_size: int) -> DataFrame:
    """Compute each group's ``cuts``: the list ids that split it into shards of similar weight."""
    list_weights = indexed.groupBy("group", col("probes")[0].alias("list")).agg(
        _total_weight().alias("own")
    )
    preceding_weight = F.sum("own").over(
        Window.partitionBy("group").orderBy("list")
    ) - col("own")
    sharded = list_weights.withColumn(
        "shard", floor(preceding_weight / (block_size * _SHARD_FILL))
    )
    starts = materialize(
        sharded.groupBy("group", "shard").agg(F.min("list").alias("list")), "shards"
    )
    boundary_array = sort_array(collect_list(when(col("shard") > 0, struct("list"))))
    boundaries = starts.groupBy("group").agg(boundary_array.alias("cuts"))
    return broadcast(boundaries) if fits_broadcast(starts) else boundaries


def _total_weight(condition: Column | bool = True) -> Column:
    return F.sum(when(lit(condition), ceil(col("width") / _DIMENSIONS_PER_UNIT)))


def _in_tiles(replicas: DataFrame, block_size: int) -> GroupedData:
    """Group into tiles that co-locate each query with all vectors indexed in its probed shards."""
    is_primary = col("is_home")
    grids = replicas.groupBy("group", "shard").agg(
        ceil(_total_weight() / (block_size * _QUERIES_PER_INDEXED_VECTOR)).alias(
            "rows"
        ),
        ceil(_total_weight(is_primary) / block_size).alias("columns"),
    )
    with_grid = look_up(replicas, materialize(grids, "grids"), ["group", "shard"])

    # In a shard's tile grid, a query is replicated to one row and an indexed vector to one column.
    row, column = (pmod(xxhash64("node"), col(axis)) for axis in ("rows", "columns"))
    query_tiles = transform(expr("sequence(0, columns - 1)"), lambda j: array(row, j))
    index_tiles = transform(expr("sequence(0, rows - 1)"), lambda i: array(i, column))
    tiles = when(is_primary, array_union(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    tile = col("tile")
    return (
        with_grid.withColumn("tile", explode(tiles))
        .withColumns(
            {"is_query": tile[0] == row, "is_filed": is_primary & (tile[1] == column)}
        )
        .drop("is_home", "width", "rows", "columns")
        .groupBy("group", "shard", "tile")
    )


def _search_tile(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for left, right in _find_similar_pairs(tile, quantizer, min_cosine):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_roots(roots, left, right)
    links = pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links})
    return links.filter(n_links > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, quantizer: Quantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs, one query chunk at a time, without duplicates."""
    if not len(indexed_rows := np.flatnonzero(tile["is_filed"])):
        return
    unit_vectors = _l2_normalise(tile["embedding"])
    probes = _to_padded_matrix(tile["probes"])
    codes = _to_matrix(tile["code"].take(indexed_rows)).view(np.uint8)
    lists = InvertedLists(quantizer, probes[indexed_rows, 0], codes)
    squared_radii = (
        np.sqrt(2 - 2 * min_cosine) + tile["error"].to_numpy()[indexed_rows]
    ) ** 2 + _ROUNDING_TOLERANCE
    query_probes = np.where(np.asarray(tile["is_query"])[:, None], probes, -1)

    for rows, members in lists.search(unit_vectors, query_probes, squared_radii):
        is_match = (
            _cosine_similarities(unit_vectors, rows, indexed_rows[members])
            >= min_cosine
        )
        if is_match.any():
            left = rows[is_match]
            right = indexed_rows[members[is_match]]
            # If both vectors probe each other's list, only the one with the lower id emits the pair.
            emit_mask = left < right
            emit_mask[~emit_mask] = (
                probes[left[~emit_mask], :1] != probes[right[~emit_mask]]
            ).all(axis=1)
            yield left[emit_mask], right[emit_mask]


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact cosines of row pairs with one matrix product of each side's distinct rows."""
    (left, left_rows), (right, right_rows) = pd.factorize(left), pd.factorize(right)
    return (unit_vectors[left_rows] @ unit_vectors[right_rows].T)[left, right]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    """Convert variable-length lists to a matrix padded with -1."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), -1, np.int32)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _l2_normalise(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors in double precision, rescaling first so that squares cannot overflow."""
    values = _to_matrix(vectors).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)
