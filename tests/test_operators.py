"""Test the default and fallback paths of skew-safe operators against brute-force results."""

from __future__ import annotations

import random
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from milepost.operators import components, joins, ordering, regions
from milepost.operators import settings as configured
from tests.support.comparing import assert_rows
from tests.support.recordings import frame

SEQUENCE_SCHEMA = "key int, at bigint, value int"


def scan_with_all_aggregates(df, keys):
    value = col("value")
    return ordering.order_within_keys(df, keys, ["at"]).scan(
        previous_at=ordering.previous(col("at")),
        last=ordering.last_before(value),
        next=ordering.first_after(value),
        top=ordering.max_before(value),
        total=ordering.sum_before(value),
    )


def compute_expected_scan(rows):
    for _, group in groupby(sorted(set(rows)), key=lambda row: row[0]):
        sequence = list(group)
        for position, row in enumerate(sequence):
            preceding = [
                value for *_, value in sequence[:position] if value is not None
            ]
            following = [
                value for *_, value in sequence[position + 1 :] if value is not None
            ]
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            previous_at = sequence[position - 1][1] if position else None
            yield (
                *row,
                previous_at,
                *nearest,
                max(preceding, default=None),
                sum(preceding),
            )


def make_skewed_rows(n_duplicates):
    rng = random.Random(n_duplicates)
    hot_rows = [
        (0, at, rng.choices([None, rng.randint(-9, 9)], [99, 1])[0])
        for at in range(1200)
    ]
    cold_rows = [
        (key, at, rng.choice([None, at]))
        for key in range(1, 99)
        for at in range(key % 7)
    ]
    rows = (
        hot_rows
        + cold_rows
        + rng.sample(hot_rows + cold_rows, 200)
        + [hot_rows[600]] * n_duplicates
    )
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("copies", [0, 900])
def test_scan_is_exact_when_hot_key_is_split(spark, copies):
    rows = make_skewed_rows(copies)
    scanned = scan_with_all_aggregates(frame(spark, rows, SEQUENCE_SCHEMA), ["key"])
    assert scanned.is_cut
    assert_rows(scanned.rows(), list(compute_expected_scan(rows)))


def test_scan_without_keys_uses_global_ordering(spark):
    rows = [row for row in make_skewed_rows(0) if row[0] == 0]
    scanned = scan_with_all_aggregates(frame(spark, rows, SEQUENCE_SCHEMA), [])
    assert scanned.is_cut
    assert_rows(scanned.rows(), list(compute_expected_scan(rows)))


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(-(2**63), 2**63 - 1)),
        st.none() | st.integers(-99, 99),
        max_size=40,
    )
)
def test_scan_is_exact_for_any_chunk_boundaries(spark, values):
    rows = [(*composite_key, value) for composite_key, value in values.items()]
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(ordering, "SAMPLES_PER_PIECE", 2)
        scanned = scan_with_all_aggregates(
            frame(spark, rows + rows[:3], SEQUENCE_SCHEMA), ["key"]
        )
    assert_rows(scanned.rows(), list(compute_expected_scan(rows)))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_scan_plans_and_runs_at_max_chunk_count(spark, monkeypatch, keys):
    monkeypatch.setattr(ordering, "PIECES_PER_TASK", ordering.MAX_CHUNKS)
    df = spark.range(1_000_000).select((col("id") < 0).alias("key"), "id")
    scanned = ordering.order_within_keys(df, keys, ["id"]).scan(
        n=ordering.sum_before(lit(1))
    )
    mismatch_count_expr = count_if(col("n") != col("id"))
    n_mismatches, max_chunk_id = scanned.frame.agg(
        mismatch_count_expr, F.max("_piece")
    ).first()
    assert n_mismatches == 0 and max_chunk_id > 16_000


def test_chunk_size_is_bounded_with_hot_key_and_heavily_duplicated_row(spark):
    bucket = col("id") % 3
    df = spark.range(300_000).select(
        when(bucket == 2, col("id")).otherwise(bucket).alias("key"),
        when(bucket == 1, 0).otherwise(col("id")).alias("at"),
    )
    chunk_sizes = (
        ordering.order_within_keys(df, ["key"], ["at"])
        .frame.groupBy("key", "_piece")
        .count()
    )
    assert chunk_sizes.agg(F.max("count")).first()[0] < 300_000 / 16


@pytest.fixture(params=["broadcast", "shuffle"])
def either_way(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_VALUES", 0)
        monkeypatch.setattr(configured, "MAX_LISTED_SEGMENTS", 0)


@pytest.mark.usefixtures("either_way")
def test_look_up_keeps_duplicate_rows_and_all_matches(spark):
    df = frame(spark, [(1, 5), (1, 5), (2, 6), (3, 7), (None, 8)], "key int, own int")
    lookup_df = frame(
        spark, [(1, 10), (2, 20), (2, 21), (None, 30)], "key int, found int"
    )
    expected = [(1, 5, 10), (1, 5, 10), (2, 6, 20), (2, 6, 21)]
    assert_rows(joins.look_up(df, lookup_df, ["key"]), expected)


@pytest.mark.usefixtures("either_way")
def test_filter_by_candidates_keeps_only_matching_rows(spark):
    filtered = joins.filter_by_candidates(spark.range(5), spark.range(3, 9))
    assert_rows(filtered, [(3,), (4,)])


@pytest.mark.usefixtures("either_way")
def test_range_join_is_exact_for_any_range_width(spark):
    bounds = [-(2**31), -70_000, -257, -1, 0, 255, 256, 65_536, 2**24, 2**31 - 1]
    ranges = list(product(bounds, bounds))
    points = [*bounds, -256, 1, 300, None]
    matched = joins.join_ranges(
        frame(spark, [(point,) for point in points], "point int"),
        frame(spark, [*ranges, (None, 5)], "low int, high int"),
        "point",
        "low",
        "high",
    )
    assert_rows(
        matched, [(p, a, b) for p in points[:-1] for a, b in ranges if a <= p <= b]
    )


@pytest.mark.usefixtures("either_way")
def test_duplicate_watched_segment_does_not_duplicate_reports(spark):
    reports = frame(spark, [(47,), (47,), (48,), (None,)], "seg int")
    watched = frame(spark, [(47,), (47,), (None,)], "seg int")
    assert_rows(
        configured.reports_on_watched_segments(reports, watched), [(47,), (47,)]
    )


def test_grid_is_filled_with_zeros(spark):
    cells = frame(
        spark, [(1, 10, 5), (2, 30, 7)], "series int, window_start int, n int"
    )
    expected = [(1, 10, 5), (1, 30, 0), (2, 10, 0), (2, 30, 7)]
    assert_rows(joins.fill_grid(cells, ["series"], ["n"]), expected)


def flood_fill(cells):
    unvisited = set(cells)
    while unvisited:
        region = [unvisited.pop()]
        for key, x, y in region:
            neighbors = unvisited & {
                (key, x + dx, y + dy) for dx, dy in product((-1, 0, 1), repeat=2)
            }
            unvisited -= neighbors
            region.extend(neighbors)
        yield sorted(region)


@pytest.mark.parametrize("tile_bits", [2, 8])
def test_regions_match_flood_fill(spark, monkeypatch, tile_bits):
    monkeypatch.setattr(regions, "TILE_BITS", tile_bits)
    rng = random.Random(1)
    scattered = [
        (0, x, y) for x, y in product(range(-15, 15), repeat=2) if rng.random() < 0.35
    ]
    diagonal = [(1, step, -1 - step) for step in range(-300, 300)]
    cells = scattered + diagonal
    labelled = regions.label_regions(
        frame(spark, cells, "k int, x int, y bigint"), ["k"], "x", "y"
    )
    actual = labelled.groupBy("region").agg(
        sort_array(collect_list(struct("k", "x", "y")))
    )
    assert sorted(list(map(tuple, row[1])) for row in actual.collect()) == sorted(
        flood_fill(cells)
    )


@pytest.mark.usefixtures("either_way")
def test_look_up_does_not_replicate_lookup_table(spark, capsys):
    joins.look_up(spark.range(9), spark.range(5), ["id"]).explain()
    assert "explode" not in capsys.readouterr().out


@pytest.mark.parametrize("links_per_task", [150, components.EDGES_PER_TASK])
def test_connected_components_handles_long_chain_star_and_cycles(spark, links_per_task):
    chain = random.Random(5).sample(range(-300, 300), 600)
    star = [(2**63 - 1, node) for node in range(1000, 1300)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (7000, 7000),
        (8000, 8001),
        (8001, 8000),
    ]
    actual = components.connected_components(
        frame(spark, edges, components.EDGES_SCHEMA), links_per_task
    )
    expected = [(node, -300) for node in range(-299, 300)] + [(8001, 8000)]
    assert_rows(
        actual, expected + [(node, 1000) for node in [*range(1001, 1300), 2**63 - 1]]
    )
