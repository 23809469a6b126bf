"""Queries that apply one operator to a whole corpus table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, floor, length, sha2

from milepost.llm import tables
from milepost.llm.bpe.codec import ID_TYPE, load_tokenizer, round_trip
from milepost.llm.language import fit_profiles, identify_language
from milepost.llm.licenses import scan_licenses
from milepost.llm.near_duplicates import group_near_duplicates
from milepost.llm.quality import (
    fit_quality_model,
    compute_document_statistics,
    quality_score,
)
from milepost.llm.similar_vectors import group_similar_vectors
from milepost.llm.stages import MIN_QUALITY, pack
from milepost.llm.warc.reading import read_archive, resolve_revisits
from milepost.llm.warc.writing import write_archive
from milepost.sources.scratch import create_scratch_folder


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    held_out = tables.in_fold("doc_id", fold=0, folds=5)
    trusted = tables.labels(spark, data_dir).filter((col("quality") == 1) & ~held_out)
    doc_stats = compute_document_statistics(tables.documents(spark, data_dir), trusted)
    score = quality_score(col("statistics"), fit_quality_model(doc_stats))
    scored = doc_stats.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    return scan_licenses(tables.documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents for evaluation."""
    docs = tables.documents(spark, data_dir)
    held_out = tables.in_fold("doc_id", fold=2, folds=4)
    prediction = identify_language("text", fit_profiles(docs.filter(~held_out)))
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return classified.select("doc_id", "held_out", "guess.*")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip_col = round_trip("text", load_tokenizer()).alias("trip")
    docs = tables.documents(spark, data_dir).select("doc_id", round_trip_col)
    return docs.select(
        "doc_id",
        floor(length("trip.ids") / ID_TYPE.itemsize).alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(tables.documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    pieces = pack(spark, tables.documents(spark, data_dir), data_dir)
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group within its label, and its number of links."""
    return group_similar_vectors(tables.embeddings(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back the record for each page."""
    archive_dir = create_scratch_folder(spark, "archive")
    write_archive(tables.pages(spark, data_dir), archive_dir)
    records = resolve_revisits(read_archive(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
