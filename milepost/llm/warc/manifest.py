"""The archive's file manifest. Writing it commits the archive; readers ignore unlisted files."""

from __future__ import annotations

from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.sources.storage import Location

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "n_pages": pa.int64(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)


def commit_manifest(entries: DataFrame, archive_dir: str) -> None:
    """Write the manifest under a unique name, then record that name in the commit marker."""
    name = f"_manifest-{uuid4().hex}"
    entries.write.json(f"{archive_dir}/{name}")
    _commit_marker(entries.sparkSession, archive_dir).write_once(name)


def is_committed(spark: SparkSession, archive_dir: str) -> bool:
    """Return whether the directory contains a committed archive."""
    return _commit_marker(spark, archive_dir).exists()


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest: each ``file``, its ``bytes``, ``sha256``, ``n_pages`` and URL range."""
    if not is_committed(spark, archive_dir):
        raise FileNotFoundError(f"{archive_dir} holds no committed archive")
    name = _commit_marker(spark, archive_dir).read_text()
    return spark.read.json(f"{archive_dir}/{name}", from_arrow_schema(MANIFEST_SCHEMA))


def get_executor_uri(spark: SparkSession, archive_dir: str) -> str:
    """Return the directory as a URI that PyArrow can open on the executors."""
    return quote(Location(spark, archive_dir).uri(), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def _commit_marker(spark: SparkSession, archive_dir: str) -> Location:
    return Location(spark, f"{archive_dir}/_COMMITTED")
