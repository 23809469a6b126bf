"""Tests for embedding similarity grouping against a brute-force reference."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from milepost.llm import similar_vectors
from milepost.llm.quantizer import InvertedLists, fit_quantizer, estimate_probe_count
from milepost.llm.queries import near_duplicate_embeddings
from milepost.llm.similar_vectors import VectorIndexConfig, group_similar_vectors
from tests.llm.support import reference_components, table, with_clashing_columns
from tests.support.comparing import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_vectors_df(spark, vectors, labels):
    return table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )


def reference_edges(vectors, labels):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def group_with_shard_copies(spark, vectors, config):
    """Group vectors under a single label and return the result and the per-shard replicas."""
    with patch.object(
        similar_vectors, "_in_tiles", wraps=similar_vectors._in_tiles
    ) as tiling_spy:
        vectors_df = make_vectors_df(spark, vectors, np.zeros(len(vectors), int))
        result = (
            group_similar_vectors(vectors_df, index=config)
            .toPandas()
            .sort_values("vec_id")
        )
    return result, tiling_spy.call_args.args[0].drop("embedding").toPandas()


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(2400, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(rng, base[:1800], 0.9301),
            rotate_vectors(rng, base[1800:], 0.9299),
        ]
    )
    labels = np.zeros(len(vectors), int)
    result = (
        group_similar_vectors(make_vectors_df(spark, vectors, labels))
        .toPandas()
        .sort_values("vec_id")
    )
    expected = reference_edges(vectors, labels).sum(axis=1)
    assert (result.n_links <= expected).all()
    assert result.n_links.sum() / expected.sum() >= 0.98


@pytest.mark.parametrize(
    ("sample_size", "block_size"), [(400, 25), (400, 8192), (100, 8192)]
)
def test_exact_counts_and_groups_with_dense_clusters_and_duplicates(
    spark, sample_size, block_size
):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(200, 18)))
    cluster = rotate_vectors(rng, base[[0] * 200], rng.uniform(0.94, 0.99, (200, 1)))
    vectors = np.vstack(
        [base, cluster, base[[0] * 100], 5 * rotate_vectors(rng, base[:100], 0.99)]
    )
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    config = VectorIndexConfig(sample_size=sample_size, block_size=block_size)
    adjacency = reference_edges(vectors, labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in components
    ]
    assert_rows(
        group_similar_vectors(make_vectors_df(spark, vectors, labels), index=config),
        expected,
    )


def test_clustered_vectors_replicate_to_few_shards_without_duplicate_probes(spark):
    rng = np.random.default_rng(7)
    base = rotate_vectors(
        rng, unit(rng.normal(size=(4, 32)))[rng.integers(4, size=2000)], 0.8
    )
    vectors = np.vstack([base, rotate_vectors(rng, base, 0.99)])
    result, replicas = group_with_shard_copies(
        spark, vectors, VectorIndexConfig(block_size=500)
    )
    assert (
        result.n_links.tolist()
        == reference_edges(vectors, np.zeros(4000)).sum(axis=1).tolist()
    )
    assert replicas.shard.nunique() >= 10 and len(replicas) < 5 * len(vectors)
    primary = replicas[replicas.is_home]
    secondary = replicas[~replicas.is_home]
    assert (secondary.probes.map(len) - 1).sum() < primary.probes.map(len).sum()
    assert secondary.code.isna().all()


def test_high_dimensional_vectors_use_smaller_shards(spark):
    rng = np.random.default_rng(8)
    base = unit(rng.normal(size=(150, 1024)))
    config = VectorIndexConfig(block_size=400, subspace_width=64)
    result, replicas = group_with_shard_copies(
        spark, np.vstack([base, rotate_vectors(rng, base, 0.99)]), config
    )
    assert (result.n_links == 1).all()
    assert replicas[replicas.is_home].shard.value_counts().max() <= 150


def test_lower_threshold_uses_more_probes(spark):
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(3000, 64)))
    vectors = make_vectors_df(
        spark, np.vstack([base, rotate_vectors(rng, base, 0.7001)]), np.zeros(6000, int)
    )
    result = group_similar_vectors(
        vectors, 0.7, VectorIndexConfig(min_probes=2)
    ).toPandas()
    assert result.n_links.max() == 1 and result.n_links.mean() >= 0.98


def test_estimated_probe_count_preserves_recall_with_more_lists_than_samples():
    rng = np.random.default_rng(4)
    train, held_out, base = map(unit, rng.normal(size=(3, 2000, 64)))
    quantizer = fit_quantizer(train, lists=10_000, subspace_width=4)
    assert quantizer.n_lists == 10_000

    def recall(n_probes):
        sides = base, rotate_vectors(rng, base, 0.93)
        left, right = (
            quantizer.nearest_lists(side, n_probes).tolist() for side in sides
        )
        return np.mean([a[0] in b or b[0] in a for a, b in zip(left, right)])

    assert recall(4) < 0.9
    assert (
        recall(
            estimate_probe_count(quantizer, held_out, 0.93, recall=0.995, at_least=4)
        )
        >= 0.98
    )


def test_lists_are_probed_in_order_of_centroid_distance():
    vectors = unit(np.random.default_rng(5).normal(size=(160, 8)))
    quantizer = fit_quantizer(vectors, lists=40, subspace_width=4)
    list_ids = quantizer.nearest_lists(vectors, 40)
    distances = np.linalg.norm(vectors[:, None] - quantizer.centroids(list_ids), axis=2)
    assert (np.sort(list_ids) == np.arange(40)).all() and (
        np.diff(distances) > -1e-5
    ).all()


def test_quantizer_handles_equidistant_centroids():
    vectors = np.tile(np.eye(40), (16, 1))
    quantizer = fit_quantizer(vectors, lists=40, subspace_width=4)
    assert sorted(quantizer.nearest_lists(vectors[:40], 1)[:, 0]) == list(range(40))


def test_lookup_table_matches_squared_distance_to_decoded_vector():
    vectors = unit(np.random.default_rng(2).normal(size=(1000, 16)))
    quantizer = fit_quantizer(vectors, lists=4, subspace_width=4)
    list_ids = quantizer.nearest_lists(vectors, 1)[:, 0]
    codes, errors = (
        part[list_ids == 2] for part in quantizer.encode(vectors, list_ids)
    )
    lists = InvertedLists(quantizer, list_ids, quantizer.encode(vectors, list_ids)[0])
    scanned = lists.scan(vectors[:50], np.full((50, 1), 2))
    rows, members, lookup_distances = (part.reshape(50, -1) for part in scanned)
    assert (rows.T == np.arange(50)).all() and (
        members == np.flatnonzero(list_ids == 2)
    ).all()
    decoded_distances = np.linalg.norm(
        vectors[:50, None] - quantizer.decode(codes, 2), axis=2
    )
    exact_distances = np.linalg.norm(
        vectors[:50, None] - vectors[list_ids == 2], axis=2
    )
    np.testing.assert_allclose(lookup_distances, decoded_distances**2, atol=1e-5)
    assert (
        decoded_distances <= exact_distances + errors + 1e-5
    ).all() and errors.mean() < 0.4


def test_search_returns_each_candidate_once_across_long_and_short_lists():
    vectors = unit(np.random.default_rng(9).normal(size=(1000, 16)))
    quantizer = fit_quantizer(vectors, lists=21, subspace_width=4)
    probes = quantizer.nearest_lists(vectors, 3)
    lists = InvertedLists(
        quantizer, probes[:, 0], quantizer.encode(vectors, probes[:, 0])[0]
    )
    with patch.object(lists, "scan_list", wraps=lists.scan_list) as scan_list_spy:
        batches = lists.search(vectors, probes, np.ones(1000))
        candidates = [pair for batch in batches for pair in zip(*batch)]
    assert 0 < len({call.args[1] for call in scan_list_spy.call_args_list}) < 21
    rows, members, distances = lists.scan(vectors, probes)
    required, allowed = (
        set(zip(rows[distances < d], members[distances < d])) for d in (0.999, 1.001)
    )
    assert required <= set(candidates) <= allowed and len(candidates) == len(
        set(candidates)
    )


def test_empty_lists_return_no_candidates():
    vectors = unit(np.random.default_rng(6).normal(size=(64, 8)))
    quantizer = fit_quantizer(vectors, lists=4, subspace_width=4)
    lists = InvertedLists(quantizer, np.empty(0, int), np.empty((0, 2), np.uint8))
    assert not any(map(len, lists.scan(vectors, quantizer.nearest_lists(vectors, 2))))


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0, 0.0, 0.0], 0),
    ]
    rows += [(23, [1.0, 0.0], 1), (None, [1.0, 0.0], 0)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(30, [1e300, 0.0], 0), (31, [1e-300, 0.0], 0), (31, [1e-300, 0.0], 0)]
    grouped = group_similar_vectors(
        with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))
    )
    assert_rows(grouped, [*singletons, (30, 2, 30, True), *[(31, 2, 30, False)] * 2])


def test_cosine_threshold_is_inclusive(spark):
    vectors = table(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0] * 4, 0)], VECTORS_SCHEMA
    )
    assert_rows(
        group_similar_vectors(vectors, 0.5), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_table_has_no_groups(spark):
    assert_rows(group_similar_vectors(table(spark, [], VECTORS_SCHEMA)), [])


def test_corpus_matches_brute_force(spark, corpus):
    rows = pd.read_parquet(f"{corpus}/embeddings.parquet")
    expected = reference_edges(
        np.stack(rows.embedding).astype(float), rows.label.to_numpy()
    )
    result = near_duplicate_embeddings(spark, corpus).select("vec_id", "n_links")
    assert_rows(result, list(zip(rows.vec_id, expected.sum(axis=1))))
