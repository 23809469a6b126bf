"""Readers for corpus tables, each stored as ``<table>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from milepost.sources.storage import Location


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, ``quality`` (0/1), ``toxic`` (0/1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def has_labels(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the corpus has a labels table."""
    return Location(spark, f"{data_dir}/labels.parquet").exists()


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embedding vectors: ``vec_id``, ``embedding``, ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url``, ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role``, ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def in_fold(key: str, fold: int, folds: int) -> Column:
    """Return whether ``crc32(string(key)) % folds`` equals ``fold``; false for a null key."""
    return (crc32(col(key).cast("string")) % folds).eqNullSafe(fold)
