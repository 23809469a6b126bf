"""Tests for sequence packing: sum-of-squares placement, token preservation and utilization."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm.packing import (
    OpenSequences,
    PackingConfig,
    Piece,
    assemble_sequences,
    fill_sequences,
    pack_documents,
)
from milepost.llm.queries import packed_pieces
from tests.llm.support import get_executed_plan, table, with_clashing_columns
from tests.support.comparing import assert_rows


def make_documents(lengths):
    return [Piece(n, 0, length, np.arange(length)) for n, length in enumerate(lengths)]


def test_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    sequences = OpenSequences(24)

    def compute_placement_cost(level, size):
        counts = sequences.levels.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return np.square(counts[1:-1]).sum()

    for piece in make_documents(rng.randint(1, 24) for _ in range(2000)):
        size = len(piece.ids)
        candidates = [
            level for level in range(25 - size) if level == 0 or sequences.levels[level]
        ]
        best = min(
            candidates, key=lambda level: (compute_placement_cost(level, size), -level)
        )
        assert sequences.best_level(size) == best
        sequences.place(piece)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50)), st.integers(0, 16), st.integers(1, 9))
def test_every_token_is_packed_exactly_once(lengths, max_padding, max_open):
    sequences = list(
        fill_sequences(
            make_documents(lengths), PackingConfig(1, 16, max_padding, max_open)
        )
    )
    assert all(
        0 < sum(len(piece.ids) for piece in sequence) <= 16 for sequence in sequences
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted((piece.doc_id, i) for piece in pieces for i in piece.ids)
    assert packed_tokens == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]


def test_documents_too_long_to_share_a_sequence_are_split():
    sequences = list(
        fill_sequences(make_documents([1100] * 500), PackingConfig(end_id=1))
    )
    assert len(sequences) * 2048 < 1.01 * 1100 * 500


def test_corpus_is_packed_losslessly_with_high_utilization(spark, corpus, library_ids):
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    ids = {
        row.doc_id: np.array([*library_ids(row.text), 1], "<u4")
        for row in docs.itertuples()
    }
    result = packed_pieces(spark, corpus)
    assert "Exchange" not in get_executed_plan(result)
    pieces = result.toPandas()
    for piece in pieces.itertuples():
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    for group, position in (("doc_id", "start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values(position)
        assert (
            ordered.groupby(group).length.cumsum() == ordered[position] + ordered.length
        ).all()
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        n: len(i) for n, i in ids.items()
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_packs_all_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (4, "a b"),
        (4, "a b"),
        (5, " a" * 100_000),
    ]
    docs = with_clashing_columns(table(spark, rows)).repartition(3)
    pieces = pack_documents(docs, tokenizer, PackingConfig(end_id=1))
    expected = [(1, 1), (2, 1), (None, 2), (4, 6), (5, 100_001)]
    assert_rows(pieces.groupBy("doc_id").sum("length"), expected)
    assert pieces.groupBy("sequence_id", "offset").count().where("count > 1").isEmpty()
    assert_rows(
        pack_documents(table(spark, []), tokenizer, PackingConfig(end_id=1)), []
    )


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 1, *[9] * 5]), (9, [257, 1])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, words, last
):
    config = PackingConfig(end_id=1, length=8)
    pieces = pack_documents(table(spark, [(1, " a" * words)]), tokenizer, config)
    rows = assemble_sequences(pieces, config, pad_id=9).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [[257] * 8, last]
