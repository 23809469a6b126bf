"""Tests for near-duplicate grouping against a brute-force reference, using synthetic text."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, least, lit, struct

from milepost.llm.minhash import MinHashConfig, sketch_texts
from milepost.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from milepost.llm.queries import near_duplicate_documents
from milepost.llm.tiles import group_into_tiles, plan_blocks, get_block_indices
from tests.llm.support import reference_components, table, with_clashing_columns, words
from tests.support.comparing import assert_rows


def reference_shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def reference_groups(rows):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}

    def are_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if are_similar(shingles[a], shingles[b])
    ]
    component_ids = reference_components(shingles, edges)
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n, _ in rows
    ]


def make_borderline_corpus():
    """Build near-threshold variants, a transitive chain, a large cluster and shared-prefix texts."""
    rng = random.Random(0)
    base = words(rng, 120)
    passage = words(rng, 80)
    long_text = words(rng, 400)

    def make_variant(n_changes):
        variant = base.copy()
        for position in rng.sample(range(len(base)), n_changes):
            variant[position] = f"x{rng.random()}"
        return variant

    texts = [make_variant(rng.randint(2, 4)) for _ in range(80)] + [
        make_variant(1) for _ in range(60)
    ]
    texts += [long_text[start : start + 100] for start in range(0, 300, 12)]
    texts += [passage + words(rng, rng.randint(10, 30)) for _ in range(60)] + [
        texts[3]
    ] * 50
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("block_size", [25, 1000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_size):
    rows = make_borderline_corpus()
    grouped = group_near_duplicates(table(spark, rows), block_size=block_size)
    assert_rows(grouped, reference_groups(rows))


def test_handles_edge_case_texts_and_exact_threshold(spark):
    long_text = " ".join(words(random.Random(1), 200_000))
    texts = [
        None,
        None,
        "",
        " \t",
        "a B",
        "A\x0bb ",
        "a b c",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
    ]
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6",
        long_text,
        long_text + " end",
    ]
    rows = [*enumerate(texts), (4, "a B"), (5, "A\x0bb ")]
    docs = with_clashing_columns(table(spark, [*rows, (None, "a b")]))
    assert (11, 4, 10, False) in reference_groups(rows)
    assert_rows(
        group_near_duplicates(docs), [*reference_groups(rows), (None, 1, None, True)]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, "A"), (3, None), (4, None), (None, "a"), (5, "b")]
    docs = with_clashing_columns(table(spark, rows)).select(
        "row", "text", "kept", "doc_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_empty_table_has_no_groups(spark):
    assert_rows(group_near_duplicates(table(spark, [])), [])


def test_corpus_matches_brute_force(spark, corpus):
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    expected = reference_groups(list(zip(docs.doc_id, docs.text)))
    assert_rows(near_duplicate_documents(spark, corpus), expected)


@pytest.mark.parametrize(("shared", "passes"), [(60, True), (40, False)])
def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(
    spark, shared, passes
):
    rows = [
        (2 * pair + side, " ".join(f"{pair}.{n}" for n in range(count + 4)).encode())
        for pair in range(500)
        for side, count in enumerate((80, shared))
    ]
    sketches = sketch_texts(
        table(spark, rows, "doc_id bigint, text binary"), MinHashConfig()
    )
    result = sketches.toPandas().sort_values("doc_id")
    parity = np.stack(result.parity).view(np.uint64)
    buckets = np.stack(result.buckets)
    hamming_distances = np.bitwise_count(parity[::2] ^ parity[1::2]).sum(axis=1)
    assert ((hamming_distances <= MinHashConfig().max_differing_bits) == passes).all()
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        (shared / 80) ** 5, rel=0.15
    )


def test_tiles_stay_small_and_skip_pairs_within_large_component(spark):
    members = spark.range(3000).select(
        "id",
        lit(0).alias("group"),
        lit(1).alias("weight"),
        least("id", lit(3)).alias("component"),
    )
    tiles = group_into_tiles(members.join(plan_blocks(members, 100), "group"), "id")
    pairs, total_rows = set(), 0
    for row in tiles.agg(collect_list(struct("id", "block", "low", "high"))).collect():
        tile = pa.Table.from_pylist([member.asDict() for member in row[-1]])
        left, right = (
            tile["id"].take(indices).to_pylist() for indices in get_block_indices(tile)
        )
        pairs |= {(min(a, b), max(a, b)) for a in left for b in right if a != b}
        total_rows += len(tile)
        assert len(tile) < 200
    assert (
        pairs == {(a, b) for a in range(3) for b in range(a + 1, 3000)}
        and total_rows < 3300
    )
