"""File-based tables that jobs append to or update, and that stay consistent across retries.

Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import StructType

from milepost.operators.joins import fits_broadcast
from milepost.sources.storage import Location

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A file-based table with a known schema, optionally partitioned by one integer column."""

    spark: SparkSession
    path: str
    schema: str
    partition_column: str | None = None
    file_format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def partitions(self) -> list[int]:
        """Return the existing partition values in ascending order."""
        return Location(self.spark, self.path).numbered_folders(self.partition_column)

    def partitions_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of ``df`` per partition value, in ascending partition order."""
        return dict(sorted(df.groupBy(self.partition_column).count().collect()))

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the stored rows. If ``partitions`` is given, only those folders are listed."""
        return self._scan(self.schema, partitions).select(*self.columns)

    def _scan(self, schema: str, partitions: Iterable[int] | None) -> DataFrame:
        paths = [self.path] if partitions is None else map(self._folder, partitions)
        existing_paths = [path for path in paths if Location(self.spark, path).exists()]
        if not existing_paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.load(
            existing_paths, self.file_format, schema, basePath=self.path
        )

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partition_column}={partition}"


class AppendTable(StoredTable):
    """A streaming sink table with idempotent appends.

    Each micro-batch has its own ``batch=<id>`` folders. When Spark retries an interrupted batch,
    the retry overwrites those folders instead of appending duplicates.
    """

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        partition_cols = (
            [self.partition_column, "batch"] if self.partition_column else ["batch"]
        )
        batch_df = df.select(*self.columns, lit(batch_id).alias("batch"))
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_cols).format(self.file_format).save(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one micro-batch. The table must have no partition column."""
        return replace(self, partition_column="batch").read([batch_id])

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        """Append rows, deduplicated within the batch and against earlier batches (null-safe).

        The table must be partitioned. Duplicates always share a partition, so only the partitions
        that the batch touches are read. If the batch's row hashes can be broadcast, only stored
        rows with a matching hash are shuffled. One pass over the batch finds both its partitions
        and its size; that pass is skipped if the table is empty.
        """
        row_counts = self.partitions_of(df) if self.partitions() else {}
        stored = self._scan(f"{self.schema}, batch bigint", row_counts)
        existing_rows = stored.filter(col("batch") < batch_id).select(
            *self.columns, "batch"
        )
        hashes = df.select(xxhash64(*self.columns).alias("_hash"))
        if row_counts and fits_broadcast(hashes, sum(row_counts.values())):
            hash_matches = xxhash64(*self.columns) == col("_hash")
            existing_rows = existing_rows.join(
                broadcast(hashes), hash_matches, "left_semi"
            )
        new_rows = (
            existing_rows.unionByName(
                df.select(*self.columns, lit(batch_id).alias("batch"))
            )
            .groupBy(*self.columns)
            .agg(F.min("batch").alias("batch"))
            .filter(col("batch") == batch_id)
        )
        self.append(new_rows, batch_id)


def overwrite_with_empty_table(spark: SparkSession, folder: str) -> None:
    """Clear an output by overwriting it with an empty table before it is rebuilt incrementally."""
    empty_df = spark.sql("SELECT 0 AS batch, '' AS line WHERE false")
    writer = empty_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("batch").text(folder)
