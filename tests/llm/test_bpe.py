"""Tests for BPE encoding and decoding against the tokenizers library. Edge cases are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from milepost.llm.bpe import merging
from milepost.llm.bpe.codec import decode, encode, load_tokenizer
from milepost.llm.bpe.vocabulary import DEFAULT_FILE
from milepost.llm.queries import token_round_trip
from tests.llm.support import get_executed_plan, table, with_clashing_columns, words
from tests.support.comparing import assert_rows

FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    " ",
    "\n",
    "\t",
    "1",
    "é",
    "漢",
    "!",
    "\x1c",
    "\x85",
    "\0",
    "=",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\N{NO-BREAK SPACE}",
    "\N{GRINNING FACE}",
    "a",
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT | st.text(), min_size=1, max_size=12))
def test_encode_batch_matches_library_and_round_trips(tokenizer, library_ids, texts):
    encoded = tokenizer.encode_batch(pa.array(texts))
    assert encoded.to_pylist() == [library_ids(text) for text in texts]
    assert tokenizer.decode_batch(encoded).to_pylist() == texts


@pytest.mark.parametrize("length", [255, 256, 257, 30_001])
@pytest.mark.parametrize("alphabet", ["a", "=", "0", " ", "abcdefgh", "漢字"])
def test_long_word_encoding_matches_library(tokenizer, library_ids, alphabet, length):
    word = "".join(random.Random(length).choices(alphabet, k=length))
    assert tokenizer.encode_batch(pa.array([word])).to_pylist() == [library_ids(word)]


def test_token_pairs_are_compatible_iff_bpe_reproduces_them(
    tokenizer, library_tokenizer
):
    pairs = np.random.default_rng(0).integers(0, 3000, (5000, 2))
    pairs[:500, 1] = pairs[:500, 0]
    texts = ("".join(map(library_tokenizer.id_to_token, pair)) for pair in pairs)
    encoded = [
        [token.id for token in library_tokenizer.model.tokenize(text)] for text in texts
    ]
    expected = [ids == pair for ids, pair in zip(encoded, pairs.tolist())]
    assert merging.are_compatible(*pairs.T, tokenizer.vocabulary).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_exact_merge_runs_only_when_greedy_encoding_is_wrong(
    tokenizer, library_ids, monkeypatch
):
    ids = {
        token: i for i, token in enumerate(tokenizer.vocabulary.spellings.to_pylist())
    }
    merged, original_merge = [], merging.merge_exactly

    def greedy_encode(word):
        size = max(n for n in range(len(word) + 1) if word[:n] in ids)
        return [ids[word[:size]], *(greedy_encode(word[size:]) if word[size:] else [])]

    def merge_spy(data, starts, ends, *args):
        merged.extend(
            data[start:end].tobytes().decode() for start, end in zip(starts, ends)
        )
        original_merge(data, starts, ends, *args)

    texts = words(random.Random(0), 500, "bb")
    monkeypatch.setattr(merging, "merge_exactly", merge_spy)
    tokenizer.encode_batch(pa.array(texts))
    assert sorted(merged) == sorted(
        {t for t in texts if greedy_encode(t.encode()) != library_ids(t)}
    )
    assert 0 < len(merged) < len(set(texts))


def test_token_unreachable_by_merges_is_not_emitted(tokenizer_folder, tmp_path):
    config = json.loads((tokenizer_folder / DEFAULT_FILE).read_text())
    byte_vocab = {token: i for token, i in config["model"]["vocab"].items() if i < 256}
    config["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (file := tmp_path / "tiny.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    texts = ["".join(letters) for letters in product("abc", repeat=3)]
    expected = [
        e.ids for e in tokenizers.Tokenizer.from_file(str(file)).encode_batch(texts)
    ]
    assert (
        load_tokenizer(str(file)).encode_batch(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(tokenizer_folder / "word_bpe_49k.json"))


def test_decode_batch_matches_library(tokenizer, library_tokenizer):
    id_lists = [
        *np.random.default_rng(1).integers(0, 400, (200, 6)).tolist(),
        [50256, 60000, 5],
        [],
    ]
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    decoded = tokenizer.decode_batch(
        pa.array([None, [None, 64], *id_lists])
    ).to_pylist()
    assert decoded == ["", "a", *expected]


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    rows = [
        (1, None),
        (None, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "very long\n" * 500_000),
    ]
    docs = with_clashing_columns(table(spark, rows))
    result = docs.select("doc_id", decode(encode("text", tokenizer), tokenizer))
    assert "Exchange" not in get_executed_plan(result)
    assert_rows(result, [(doc_id, text or "") for doc_id, text in rows])
    assert_rows(table(spark, []).select(encode("text", tokenizer)), [])


def test_invalid_bytes_are_encoded_as_replacement_characters(
    spark, tokenizer, library_ids
):
    encoded = spark.range(1).select(encode(lit(b"a\xffb").cast("string"), tokenizer))
    assert encoded.first()[0] == library_ids("a\N{REPLACEMENT CHARACTER}b")


def test_corpus_digests_match_library(spark, corpus, library_ids):
    def compute_digests(text):
        ids = np.array(library_ids(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    assert_rows(token_round_trip(spark, corpus), expected)
