"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

Documents that share an LSH bucket are candidates. Odd sketches filter out most false positives, and
only the rest are compared on their full shingle sets. No step enumerates all pairs in a group:

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents
   them in later steps.
2. Each bucket member is compared with the bucket's pivot, the member with the lowest id. This
   connects nearly every duplicate group in time linear in its size.
3. If the remaining members of a bucket still span several components, their sketches are compared
   in tiles. Similar documents form candidate clusters, whose texts are then also compared in tiles.

Every candidate pair is therefore either connected or rejected, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from milepost.llm.batches import split_batches
from milepost.llm.minhash import (
    MinHashConfig,
    hamming_distance,
    hash_shingles,
    sketch_texts,
)
from milepost.llm.tiles import group_into_tiles, plan_blocks, get_block_indices
from milepost.operators.components import (
    EDGES_SCHEMA,
    connected_components,
    union_roots,
    build_root_edges,
    with_component,
)
from milepost.operators.joins import look_up
from milepost.sources.scratch import materialize

# Approximate number of sketches, or texts of typical length, in each block of a tile.
BLOCK_SIZE = 1000

# Shingles per unit of text weight, so that blocks of long texts hold fewer documents.
_SHINGLES_PER_UNIT = 500

_SET_KEY = ["set_high", "set_low"]


class _Candidates(NamedTuple):
    """Texts and sketches of the documents that share a bucket with another document."""

    texts: DataFrame
    sketches: DataFrame


def group_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``text`` to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component)
    and ``kept`` (true for the document with that id).

    Texts that are null or have no words are never matched. Neither are rows with a null id, which
    get a null component and are kept. Rows with the same id are treated as one document, but each
    gets an output row. Texts are not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    sketches = materialize(sketch_texts(texts, config), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    exact_duplicates = _assign_pivots(
        valid_sketches.select("doc_id", *_SET_KEY), _SET_KEY
    )
    representatives = look_up(
        valid_sketches,
        exact_duplicates.drop("pivot"),
        ["doc_id", *_SET_KEY],
        "left_anti",
    )
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("group"))
    members = _assign_pivots(doc_buckets, ["group"])

    pairs = materialize(members.select("doc_id", "pivot").distinct(), "pairs")
    candidates = _fetch_candidates(pairs, texts, valid_sketches)
    components = _connect_to_pivots(pairs, candidates, config)
    remaining_edges = _link_remaining_members(
        members, components, candidates, config, block_size
    )
    edges = components.union(remaining_edges).union(
        exact_duplicates.select("doc_id", "pivot")
    )

    shingle_counts = sketches.select("doc_id", "n_shingles")
    grouped = with_component(
        shingle_counts, "doc_id", connected_components(edges), "component_id"
    )
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, preserving all columns.

    If several rows share a kept id, the one with the lowest text hash is retained.
    """
    id_counts = (
        group_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(id_counts.filter("NOT kept OR count > 1"), "exceptions")
    unique_docs = look_up(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).to(docs.schema)
    if (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        return unique_docs
    repeated_docs = look_up(docs, repeated_ids, ["doc_id"], "left_semi").to(docs.schema)
    min_hash_row = min_by(struct("*"), xxhash64("text")).alias("row")
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(min_hash_row).select("row.*")
    )


def _assign_pivots(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's non-pivot members with their ``pivot``, the group's lowest ``doc_id``."""
    id_ranges = members.groupBy(*group_cols).agg(F.min("doc_id"), F.max("doc_id"))
    multi_doc_groups = id_ranges.toDF(*group_cols, "pivot", "last").filter(
        "pivot < last"
    )
    pivots = materialize(multi_doc_groups.drop("last"), "pivots")
    return materialize(
        look_up(members, pivots, group_cols).filter("doc_id > pivot"), "members"
    )


def _fetch_candidates(
    pairs: DataFrame, texts: DataFrame, sketches: DataFrame
) -> _Candidates:
    """Materialise the texts and sketches of paired documents to avoid rescanning the corpus."""
    ids = pairs.select(explode(array("doc_id", "pivot")).alias("doc_id")).distinct()
    ids = materialize(ids, "candidate-ids")

    def fetch(df: DataFrame) -> DataFrame:
        return materialize(
            look_up(df, ids, ["doc_id"], "left_semi").distinct(), "candidates"
        )

    return _Candidates(
        fetch(texts), fetch(sketches.select("doc_id", "n_shingles", "parity"))
    )


def _connect_to_pivots(
    pairs: DataFrame, candidates: _Candidates, config: MinHashConfig
) -> DataFrame:
    """Compute the connected components of the verified document-pivot pairs.

    A document in a large group has different pivots across bands, and its text must be shuffled to
    each. To limit this, its nearest pivot and its lowest-id pivot are verified first, which already
    connects most of the remaining pairs.
    """
    distance = hamming_distance("parity", "of_pivot")
    doc_window = Window.partitionBy("doc_id")
    pair_sketches = _join_pair_values(
        pairs, candidates.sketches.select("doc_id", "parity")
    )
    likely_pairs = pair_sketches.select("doc_id", "pivot", distance.alias("bits"))
    likely_pairs = likely_pairs.filter(col("bits") <= config.max_differing_bits)
    priority_pivots = F.min("pivot").over(doc_window), min_by(
        "pivot", struct("bits", "pivot")
    ).over(doc_window)
    likely_pairs = materialize(
        likely_pairs.withColumn("ahead", col("pivot").isin(*priority_pivots)), "pairs"
    )
    components = connected_components(
        _verify_pairs(likely_pairs.filter("ahead"), candidates, config)
    )

    remaining_pairs = with_component(
        likely_pairs.filter("NOT ahead"), "doc_id", components, "here"
    )
    remaining_pairs = with_component(
        remaining_pairs, "pivot", components, "there"
    ).filter("here != there")
    if (remaining_pairs := materialize(remaining_pairs, "pairs")).isEmpty():
        return components
    return connected_components(
        components.union(_verify_pairs(remaining_pairs, candidates, config))
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    pair_ids = pairs.select("doc_id", "pivot")
    return pair_ids.join(values, "doc_id").join(
        values.toDF("pivot", "of_pivot"), "pivot"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: _Candidates, config: MinHashConfig
) -> DataFrame:
    """Return edges for the pairs whose exact Jaccard similarity meets the threshold."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            get_shingles = cache(lambda text: hash_shingles(text, config.shingle_words))
            shingle_sets = (
                map(get_shingles, batch[name].to_pylist())
                for name in ("text", "of_pivot")
            )
            is_match = [
                config.is_reached(_intersection_size(a, b), len(a) + len(b))
                for a, b in zip(*shingle_sets)
            ]
            yield pa.record_batch(
                {"node": batch["doc_id"], "other": batch["pivot"]}
            ).filter(is_match)

    return _join_pair_values(pairs, candidates.texts).mapInArrow(
        verify_partition, EDGES_SCHEMA
    )


def _link_remaining_members(
    members: DataFrame,
    components: DataFrame,
    candidates: _Candidates,
    config: MinHashConfig,
    block_size: int,
) -> DataFrame:
    """Find edges between bucket members that were not connected through their pivot."""
    labelled_members = materialize(
        with_component(members, "doc_id", components, "component"), "members"
    )
    block_plan = plan_blocks(labelled_members.withColumn("weight", lit(1)), block_size)
    unresolved_members = materialize(
        labelled_members.join(block_plan, "group"), "members"
    )
    member_sketches = unresolved_members.join(
        candidates.sketches.drop("n_shingles"), "doc_id"
    )
    candidate_clusters = connected_components(
        group_into_tiles(member_sketches, "doc_id").applyInArrow(
            lambda tile: _link_by_sketch(tile, config), EDGES_SCHEMA
        )
    )
    if candidate_clusters.isEmpty():
        return candidate_clusters

    cluster_members = candidate_clusters.union(
        candidate_clusters.select("other", "other").distinct()
    )
    weighted_docs = (
        with_component(
            cluster_members.toDF("doc_id", "group"), "doc_id", components, "component"
        )
        .join(candidates.sketches, "doc_id")
        .join(candidates.texts, "doc_id")
        .withColumn("weight", ceil(col("n_shingles") / _SHINGLES_PER_UNIT))
    )
    weighted_docs = materialize(weighted_docs, "neighbours")
    tiles = group_into_tiles(
        look_up(weighted_docs, plan_blocks(weighted_docs, block_size), ["group"]),
        "doc_id",
    )
    return tiles.applyInArrow(lambda tile: _link_by_text(tile, config), EDGES_SCHEMA)


def _link_by_sketch(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    left, right, candidate_mask = _find_candidate_pairs(tile, config)
    rows, columns = np.nonzero(candidate_mask)
    roots = union_roots(np.arange(len(tile)), left[rows], right[columns])
    return build_root_edges(tile["doc_id"].to_numpy(), roots)


def _link_by_text(tile: pa.Table, config: MinHashConfig) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping those already connected."""
    left, right, candidate_mask = _find_candidate_pairs(tile, config)
    get_shingles = cache(
        lambda row: hash_shingles(tile["text"][row].as_py(), config.shingle_words)
    )
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    for left_row, row_mask in zip(left.tolist(), candidate_mask):
        right_rows = right[row_mask]
        left_component = component_indices[[left_row]]
        for right_row in right_rows[
            roots[component_indices[right_rows]] != roots[left_component]
        ].tolist():
            if roots[component_indices[right_row]] != roots[left_component]:
                a = get_shingles(left_row)
                b = get_shingles(right_row)
                if config.is_reached(_intersection_size(a, b), len(a) + len(b)):
                    roots = union_roots(
                        roots, left_component, component_indices[[right_row]]
                    )
    return build_root_edges(components, roots)


def _find_candidate_pairs(
    tile: pa.Table, config: MinHashConfig
) -> tuple[np.ndarray, ...]:
    """Return both blocks' row indices and a mask of cross-component pairs with similar sketches."""
    left, right = get_block_indices(tile)
    parity = tile["parity"].combine_chunks().flatten().to_numpy().view(np.uint64)
    distances = np.zeros((len(left), len(right)), np.uint32)
    for word in parity.reshape(len(tile), -1).T:
        distances += np.bitwise_count(word[left, None] ^ word[right])
    components = tile["component"].to_numpy()
    compare_components = np.less if np.array_equal(left, right) else np.not_equal
    is_cross_component = compare_components(components[left, None], components[right])
    return left, right, is_cross_component & (distances <= config.max_differing_bits)


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
