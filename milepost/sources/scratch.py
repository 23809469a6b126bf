"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from milepost.session import is_local
from milepost.sources.storage import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CLEAN_UP_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder in the shared folder that ``spark.checkpoint.dir`` names.

    Like Spark's own checkpoints, it is removed when the application ends if the session asks for
    checkpoints to be cleaned. A local session that names no shared folder gets a temporary one.
    """
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    root = shared or Path(tempfile.gettempdir()).as_uri()
    folder = f"{root.rstrip('/')}/milepost-{label}-{uuid4().hex}"
    should_clean_up = (
        not shared or spark.conf.get(CLEAN_UP_SETTING, "false").lower() == "true"
    )
    Location(spark, folder).make_folder(remove_at_exit=should_clean_up)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, for reuse or to truncate lineage."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
