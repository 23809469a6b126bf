"""Tests for the pipeline stages on synthetic low-quality, duplicate and edge-case documents."""

from __future__ import annotations

import random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from milepost.llm import stages, tables
from tests.llm.support import generate_prose, table, with_clashing_columns
from tests.support.comparing import assert_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

pytestmark = pytest.mark.usefixtures("tokenizer_folder")


def write_corpus(spark, folder, docs, high_quality_ids):
    documents = with_clashing_columns(table(spark, docs, DOCUMENTS_SCHEMA))
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = table(
        spark,
        [(n, 1) for n in high_quality_ids] + [(None, None)],
        "doc_id bigint, quality int",
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (n, generate_prose(rng, 40, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 150)
    ]
    edge_cases = [
        (None, generate_prose(rng, 40), "aa"),
        (300, generate_prose(rng, 40), None),
        (301, generate_prose(rng, 9000), "aa"),
    ]
    duplicates = [
        clean[0],
        (400, clean[1][1], "bb"),
        (401, clean[2][1] + " Kaki tomi.", "aa"),
    ]
    unknown_lang = [(500, generate_prose(rng, 40, "cc"), None)]
    low_quality = [
        (600 + n, text.upper().replace(" ", "!! "), lang)
        for n, text, lang in clean[:60]
    ]
    low_quality += [(700, None, "aa"), (701, "", None)]
    docs = clean + edge_cases + duplicates + unknown_lang + low_quality
    folder = write_corpus(spark, tmp_path, docs, [*range(0, 300, 3), 301, 500])

    docs_df = tables.documents(spark, folder)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), to_drop in zip(
        filters, (low_quality, unknown_lang, duplicates), strict=True
    ):
        result = stage(spark, docs_df, folder)
        docs = docs[: -len(to_drop)]
        assert result.dtypes == docs_df.dtypes
        docs_df = result.checkpoint()
        assert_rows(docs_df.select("doc_id", "text", "lang"), docs)
    packed = pack(spark, docs_df, folder).filter("start = 0")
    assert_rows(
        packed.select("doc_id"), [(doc_id,) for doc_id, *_ in clean + edge_cases]
    )


def test_language_filter_drops_random_letters_in_known_script(spark):
    rng = random.Random(1)
    known = [
        (n, generate_prose(rng, 5, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    noise = (99, "".join(rng.choices(ascii_lowercase + "    ", k=2000)), None)
    docs = table(spark, [*known, noise], DOCUMENTS_SCHEMA)
    assert_rows(stages.keep_known_languages(spark, docs, ""), known)


def test_language_filter_without_labels_keeps_all_texts_with_letters(spark):
    docs = table(
        spark, [(1, "abc", None), (2, "123", None), (3, None, None)], DOCUMENTS_SCHEMA
    )
    assert_rows(stages.keep_known_languages(spark, docs, ""), [(1, "abc", None)])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])), [])
