"""Pipeline stages that turn raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and fits any model it needs on its input documents.
Filtering stages return a subset of the input rows with all columns unchanged. Every stage returns
an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.llm import tables
from milepost.llm.bpe.codec import load_tokenizer
from milepost.llm.language import fit_profiles, identify_language
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.packing import PackingConfig, pack_documents
from milepost.llm.quality import (
    fit_quality_model,
    compute_document_statistics,
    quality_score,
)
from milepost.llm.text_statistics import text_statistics

MIN_QUALITY = 0.3

# Text that scores below this against every profile is treated as an unknown language. Random
# letters in a known script score about 0.3.
MIN_LANGUAGE_SCORE = 0.4

PACKING = PackingConfig(end_id=1)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scoring below ``MIN_QUALITY``, using those labelled good as the trusted set.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together, and null ids are
    allowed. Text statistics are recomputed to avoid shuffling the texts in a join with the scores.
    """
    trusted = tables.labels(spark, data_dir).filter(col("quality") == 1)
    model = fit_quality_model(compute_document_statistics(docs, trusted))
    return docs.filter(quality_score(text_statistics("text"), model) >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match none of the language profiles fitted from the ``lang`` labels.

    Null texts and texts without letters are dropped. Each row is classified by its text, regardless
    of its own ``lang``. If no row has a language label, all texts containing a letter are kept.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        identify_language("text", profiles)["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per group; see :func:`drop_near_duplicates`."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with the default tokenizer; see :func:`pack_documents`."""
    return pack_documents(docs, load_tokenizer(), PACKING)
