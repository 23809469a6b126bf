"""Tests for scaled fingerprints on synthetic text: hash sampling, containment and merging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    shiftrightunsigned,
    split,
    xxhash64,
)

from milepost.llm.fingerprints import (
    FingerprintConfig,
    containment,
    compute_containment,
    fingerprint,
    merge,
    merge_fingerprints,
    downsample_fingerprint,
    to_hex_string,
)
from tests.llm.support import has_native_plan, table, with_clashing_columns
from tests.support.comparing import assert_rows

PAIRS_SCHEMA = "a string, b string"


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_fingerprint_keeps_exactly_the_hashes_below_threshold(spark):
    shingle = ((col("id") + offset).cast("string") for offset in range(5))
    hashes = (
        spark.range(996).select(shiftrightunsigned(xxhash64(*shingle), 4)).collect()
    )
    expected = sorted(
        value for value, in hashes if value < FingerprintConfig().threshold
    )
    assert (
        table(spark, [(1, make_number_text(0, 1000))])
        .select(fingerprint("text"))
        .first()[0]
        == expected
    )


def test_containment_detects_passage_in_much_longer_text(spark):
    long_text = make_number_text(0, 400_000)
    rows = [
        (make_number_text(5000, 5400), long_text),
        (make_number_text(-200, 200), long_text),
        (make_number_text(-400, 0), long_text),
    ]
    scores = table(spark, rows, PAIRS_SCHEMA).select(
        containment(fingerprint("a"), fingerprint("b"))
    )
    assert has_native_plan(scores)
    assert [score for score, in scores.collect()] == [
        1,
        pytest.approx(0.5, abs=0.15),
        0,
    ]


def test_merge_and_downsample_match_direct_fingerprinting(spark):
    parts = table(
        spark,
        [
            (make_number_text(0, n + 4), make_number_text(n, 2 * n + 4))
            for n in (1, 2, 300)
        ],
        PAIRS_SCHEMA,
    )
    full_text = concat_ws(" ", "a", array_join(F.slice(split("b", " "), 5, 1000), " "))
    coarse_config = FingerprintConfig(scale=50)
    matches = parts.select(
        merge(fingerprint("a"), fingerprint("b")) == fingerprint(full_text),
        downsample_fingerprint(fingerprint(full_text), coarse_config)
        == fingerprint(full_text, coarse_config),
    )
    assert_rows(matches, [(True, True)] * 3)


def test_computes_document_containment_in_merged_collection(spark):
    def fingerprint_texts(*texts):
        return table(spark, enumerate(texts)).withColumn(
            "fingerprint", fingerprint("text")
        )

    collection = merge_fingerprints(
        fingerprint_texts(
            make_number_text(0, 504),
            make_number_text(500, 1000),
            make_number_text(500, 1000),
            None,
        )
    )
    docs = fingerprint_texts(
        make_number_text(300, 700), make_number_text(2000, 2100), None
    )
    assert_rows(compute_containment(docs, collection), [(0, 1), (1, 0), (2, 0)])


def test_fingerprint_handles_edge_case_texts(spark):
    expected_scores = {
        (None, ""): 1,
        (" \n", "a"): 0,
        ("a", None): 0,
        ("A  b", "a\nB"): 1,
        ("a", "b"): 0,
    }
    pairs = with_clashing_columns(table(spark, [*expected_scores] * 2, PAIRS_SCHEMA))
    a, b = fingerprint("a"), fingerprint("b")
    expected = [
        (*pair, score, score == 1) for pair, score in expected_scores.items()
    ] * 2
    assert_rows(
        pairs.select("a", "b", containment(a, b), to_hex_string(a) == to_hex_string(b)),
        expected,
    )
    assert_rows(table(spark, [], PAIRS_SCHEMA).select(a), [])
