"""Tests for rank-order language ID using brute force, synthetic languages and held-out data."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
import pytest

from milepost.llm.language import fit_profiles, identify_language
from milepost.llm.queries import document_languages
from tests.llm.support import SYLLABLES, generate_prose, table, with_clashing_columns

LABELLED_SCHEMA = "lang string, text string"


def collect_predictions(spark, texts, profiles, **options):
    docs = with_clashing_columns(table(spark, enumerate(texts)))
    predictions = docs.select("doc_id", identify_language("text", profiles, **options))
    return [pred for _, pred in sorted(predictions.collect())]


def reference_profile(texts, size):
    padded = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    ngrams = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngrams[" "]
    return sorted(ngrams, key=lambda ngram: (-ngrams[ngram], len(ngram), ngram))[:size]


def test_distances_match_brute_force(spark):
    rng = random.Random(0)
    training = [
        (name, generate_prose(rng, 5, name)) for name in SYLLABLES for _ in range(6)
    ]
    texts = [
        generate_prose(rng, 1, a) + " 42 " + generate_prose(rng, 2, b)
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    profiles = fit_profiles(
        table(spark, training, LABELLED_SCHEMA).repartition(3), size=80
    )
    for text, pred in zip(
        texts, collect_predictions(spark, texts, profiles, document_size=40)
    ):
        distances = {}
        for name in SYLLABLES:
            profile = reference_profile(
                (text for lang, text in training if lang == name), 80
            )
            doc_ranks = enumerate(reference_profile([text], 40))
            distances[name] = sum(
                abs(profile.index(g) - n) if g in profile else 80 for n, g in doc_ranks
            )
        assert pred.lang_pred == min(distances, key=distances.get)
        assert pred.score == pytest.approx(1 - min(distances.values()) / (40 * 80))


def test_handles_edge_case_texts_and_labels(spark):
    training = [
        ("b", "abc"),
        ("a", "abc"),
        ("c", "xyz"),
        ("c", "xyz"),
        (None, "qq"),
        ("d", None),
    ]
    profiles = fit_profiles(
        with_clashing_columns(table(spark, training, LABELLED_SCHEMA))
    )
    assert profiles.languages == ["a", "b", "c"]
    texts = [
        None,
        "",
        "12 !\N{COMBINING ACUTE ACCENT}",
        "ABC",
        "漢字",
        "abc " * 9 + "xyz " * 10**6,
    ]
    predictions = collect_predictions(spark, texts, profiles)
    assert [pred.lang_pred for pred in predictions] == [
        "und",
        "und",
        "und",
        "a",
        "a",
        "c",
    ]
    assert [pred.score for pred in predictions[:5]] == [0, 0, 0, 1, 0]
    assert collect_predictions(spark, [], profiles) == []


def test_language_is_undetermined_without_training_data(spark):
    assert collect_predictions(
        spark, ["abc"], fit_profiles(table(spark, [], LABELLED_SCHEMA))
    ) == [("und", 0, 0)]


def test_identifies_language_of_held_out_documents(spark, corpus):
    docs = pd.read_parquet(f"{corpus}/documents.parquet")
    joined = document_languages(spark, corpus).toPandas().merge(docs, validate="1:1")
    held_out = joined[joined.held_out]
    assert len(joined) == len(docs) and joined.score.between(0, 1).all()
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.99
