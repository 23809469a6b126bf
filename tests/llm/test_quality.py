"""Tests for positive-unlabeled quality learning. The small corpora and their noise are synthetic."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from milepost.llm import quality
from milepost.llm.queries import quality_scores
from milepost.llm.text_statistics import compute_statistics
from milepost.llm.texts import character_kinds
from tests.llm.support import generate_prose, table, with_clashing_columns
from tests.support.comparing import assert_rows

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " >> "),
    lambda text: " ".join(text.split()[:4] * 40),
)


def score_with_model(doc_stats, model):
    score = quality.quality_score(col("statistics"), model).alias("score")
    return doc_stats.select("doc_id", score)


@pytest.fixture(scope="module")
def mixture(spark):
    """Return document statistics. Ids below 700 are clean, and a third of those are trusted."""
    rng = random.Random(0)
    texts = [generate_prose(rng, rng.randint(8, 30)) for _ in range(1000)]
    rows = [
        (n, text if n < 700 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in enumerate(texts)
    ]
    return quality.compute_document_statistics(
        table(spark, rows), spark.range(0, 700, 3).toDF("doc_id")
    )


def test_training_recovers_prior_and_classes_and_lowers_risk(mixture):
    def evaluate(model):
        scores = (
            score_with_model(mixture, model)
            .toPandas()
            .sort_values("doc_id")
            .score.to_numpy()
        )
        return (
            quality.non_negative_risk(
                model.prior, scores[:700:3].mean(), scores.mean()
            ),
            scores,
        )

    model = quality.fit_quality_model(mixture)
    risk, scores = evaluate(model)
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert ((scores >= 0.3) == (np.arange(1000) < 700)).mean() >= 0.99
    assert 0 <= risk < evaluate(quality.fit_quality_model(mixture, passes=0))[0]


def test_negative_class_risk_is_clamped_at_zero():
    assert quality.non_negative_risk(0.5, 0.9, 0.65) == pytest.approx(0.05 + 0.2)
    assert quality.non_negative_risk(0.5, 0.9, 0.30) == pytest.approx(0.05)


def test_prior_is_estimated_from_bins_without_negatives():
    trusted = np.array([0, 1000, 4000, 5000])
    negatives = np.array([15_000, 5000, 0, 0])
    assert quality.estimate_prior(trusted, 3 * trusted + negatives) == pytest.approx(
        0.6
    )


def test_statistics_match_hand_computed_values():
    stats = compute_statistics("Go go!!\nGo go!!\n12 $", character_kinds())
    assert (stats.capitals, stats.digits, stats.symbols) == (2 / 8, 2 / 20, 1 / 20)
    assert (stats.short_words, stats.commonest_word) == (2 / 6, 1 / 6)
    assert stats.repeated_lines == pytest.approx(1 / 3)


def test_scoring_handles_edge_case_rows(spark):
    clean_text = generate_prose(random.Random(1), 20)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\x1c"),
        (4, clean_text),
        (4, clean_text),
        (None, clean_text),
    ]
    rows.append((5, "#" * 10**6))
    trusted = table(spark, [(1,), (4,), (4,), (None,)], "doc_id bigint")
    doc_stats = quality.compute_document_statistics(
        with_clashing_columns(table(spark, rows)), trusted
    )
    scores = score_with_model(doc_stats, quality.fit_quality_model(doc_stats))
    expected = [(1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (None, 1), (5, 0)]
    assert_rows(scores.withColumn("score", F.round("score", 1)), expected)


@pytest.mark.parametrize("rows", [[], [(1, "Some text.")]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    doc_stats = quality.compute_document_statistics(
        table(spark, rows), table(spark, [])
    )
    assert_rows(
        score_with_model(doc_stats, quality.fit_quality_model(doc_stats)),
        [(1, 0.5)] * len(rows),
    )


def test_clean_corpus_passes_quality_threshold(mixture):
    clean = mixture.where("doc_id < 700")
    assert (
        score_with_model(clean, quality.fit_quality_model(clean))
        .where("score >= 0.3")
        .count()
        >= 693
    )


def test_predicts_held_out_labels_without_leakage(spark, corpus, tmp_path):
    labels = pd.read_parquet(f"{corpus}/labels.parquet")
    held_out = labels.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 5 == 0)
    inverted = labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    )
    inverted.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    joined = quality_scores(spark, str(tmp_path)).toPandas().merge(labels[held_out])
    assert joined.held_out.all() and joined.score.between(0, 1).all()
    assert (joined.predicted == joined.quality).mean() >= 0.97
