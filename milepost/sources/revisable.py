"""A partitioned Parquet table with upserts whose cost scales with the size of the change."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from milepost.operators.joins import look_up
from milepost.sources.scratch import cached, materialize
from milepost.sources.storage import Location
from milepost.sources.stored import StoredTable, Transform, overwrite_with_empty_table

# Takes the stored rows to revise and a function that filters other DataFrames to the affected keys.
Rewrite = Callable[[DataFrame, Transform], DataFrame]

# Rewrite partitions once their patches would reach this fraction of rows or this revision count.
MAX_PATCH_SHARE = 0.25
MAX_PATCH_REVISIONS = 32


@dataclass(frozen=True)
class RevisableTable(StoredTable):
    """A merge-on-read table that is updated by partition or, if it has ``keys``, by key.

    A revision that is small relative to its partitions writes only the affected keys' rows, as a
    patch in the partitions' ``_patches`` folders. :meth:`read` applies patches; a plain Parquet
    reader sees them only after the partition is rewritten, which :meth:`compact` does on demand.

    Rows are written once, to the ``_revision`` staging folder, and the files are then moved into
    place. If the job fails midway, the next revision completes the moves before reading anything.
    """

    keys: Sequence[str] = ()

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only those folders are listed."""
        return self._current(
            None if partitions is None else list(partitions), lambda df: df
        )

    def partitions_with(
        self, condition: Column, partitions: Sequence[int]
    ) -> list[int]:
        """Return the partitions in which a current or superseded row matches ``condition``."""
        df = super().read(partitions)
        patches = self._patches(partitions)
        if patches is not None:
            df = df.unionByName(patches.filter("NOT _is_void").select(*self.columns))
        return list(self.partitions_of(df.filter(condition)))

    def merge(
        self, changes: DataFrame, combine: Transform, inputs: Sequence[str] = ()
    ) -> None:
        """Union changes with the stored rows for their keys and store the result of ``combine``."""

        def merge_changes(stored: DataFrame) -> DataFrame:
            return combine(stored.unionByName(changes, allowMissingColumns=True))

        if self.applied_inputs() or self.partitions():
            counts = self.partitions_of(changes)
            n_changes = sum(counts.values())
            self.revise(
                counts,
                lambda stored, _: merge_changes(stored),
                changes,
                inputs,
                n_changes,
            )
        else:
            self._fill(merge_changes(self.read([])), inputs)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing those with the same keys. Keys must determine the partition."""
        with cached(changes.select(*self.columns)) as df:
            self.revise(
                self.partitions_of(df),
                lambda stored, _: stored.join(df, list(keys), "left_anti").unionByName(
                    df
                ),
            )

    def revise(
        self,
        partitions: Iterable[int],
        rewrite: Rewrite,
        changes: DataFrame | None = None,
        inputs: Sequence[str] = (),
        n_arrivals: int | None = None,
    ) -> None:
        """Replace rows in ``partitions`` with the output of ``rewrite``, within those partitions.

        If ``changes`` is given, ``rewrite`` may only modify rows with matching keys, so other rows
        can be skipped. ``n_arrivals`` is the row count of ``changes`` and is computed if omitted.
        A non-idempotent revision should name its ``inputs``, which are committed along with the
        rows; see :meth:`applied_inputs`.
        """
        partitions = sorted(set(partitions))
        number = len(self.applied_inputs())
        if not partitions:
            return
        is_patch = changes is not None and self._takes_patch(
            partitions, changes, n_arrivals
        )
        if is_patch:
            revised = self._patch(partitions, rewrite, changes).withColumn(
                "_number", lit(number)
            )
        else:
            revised = rewrite(self.read(partitions), lambda df: df).select(
                *self.columns
            )
        self._stage(revised)
        self._commit(partitions, inputs, number, is_patch)

    def compact(self) -> None:
        """Rewrite patched partitions so that plain Parquet readers see the current rows."""
        self.recover()
        if (patches := self._patches(None)) is not None:
            self.revise(self.partitions_of(patches), lambda stored, _: stored)

    def applied_inputs(self) -> list[str]:
        """Return the names of all committed inputs and revisions."""
        self.recover()
        return Location(self.spark, f"{self.path}/_applied").names()

    def recover(self) -> None:
        """Publish the staged revision if it is complete and not yet published."""
        if self._manifest.exists():
            revision = json.loads(self._manifest.read_text())
            if not self._receipt(revision["receipts"][-1]).exists():
                self._publish(**revision)

    def _current(
        self, partitions: Sequence[int] | None, key_filter: Transform
    ) -> DataFrame:
        base = key_filter(super().read(partitions))
        patches = self._patches(partitions)
        if patches is None:
            return base
        latest = (
            key_filter(patches)
            .groupBy(*self._unit)
            .agg(F.max("_number").alias("_number"))
        )
        patched = patches.join(latest, latest.columns, "left_semi").filter(
            "NOT _is_void"
        )
        unpatched = base.join(latest, self._unit, "left_anti")
        return patched.select(*self.columns).unionByName(unpatched)

    def _takes_patch(
        self, partitions: list[int], changes: DataFrame, n_arrivals: int | None
    ) -> bool:
        if set(partitions).isdisjoint(self.partitions()):
            return False
        n_arrivals = changes.count() if n_arrivals is None else n_arrivals
        row_budget = MAX_PATCH_SHARE * super().read(partitions).count() - n_arrivals
        if row_budget <= 0 or (patches := self._patches(partitions)) is None:
            return row_budget > 0
        n_patch_rows, n_revisions = patches.agg(
            count("*"), count_distinct("_number")
        ).first()
        return n_patch_rows < row_budget and n_revisions < MAX_PATCH_REVISIONS

    def _patch(
        self, partitions: list[int], rewrite: Rewrite, changes: DataFrame
    ) -> DataFrame:
        """Build a patch for the changed keys. Tombstones hide old rows even if not replaced."""
        keys = materialize(changes.select(*self.keys).distinct(), "keys")

        def filter_to_keys(df: DataFrame) -> DataFrame:
            return look_up(df, keys, self.keys, "left_semi")

        stored = materialize(self._current(partitions, filter_to_keys), "affected")
        revised = rewrite(stored, filter_to_keys).select(
            *self.columns, lit(False).alias("_is_void")
        )
        tombstones = stored.select(*self._unit, lit(True).alias("_is_void")).distinct()
        patch = revised.unionByName(tombstones, allowMissingColumns=True)
        return patch.withColumn("_partition", col(self.partition_column).cast("bigint"))

    def _patches(self, partitions: Iterable[int] | None) -> DataFrame | None:
        if not self._description.exists():
            return None
        paths = map(
            self._patch_folder, self.partitions() if partitions is None else partitions
        )
        if not (
            existing_paths := [
                path for path in paths if Location(self.spark, path).exists()
            ]
        ):
            return None
        schema = f"{self.schema}, _is_void boolean, _partition bigint, _number int"
        patches = self.spark.read.schema(schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )
        partition_type = patches.schema[self.partition_column].dataType
        return patches.withColumn(
            self.partition_column, col("_partition").cast(partition_type)
        )

    def _fill(self, df: DataFrame, inputs: Sequence[str]) -> None:
        """Run the initial load. No lookup is needed, so partitions come from the staged output."""
        self._stage(df.select(*self.columns))
        partitions = Location(self.spark, self._staging).numbered_folders(
            self.partition_column
        )
        if partitions:
            self._commit(partitions, inputs, number=0, is_patch=False)

    def _stage(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(self.partition_column).parquet(self._staging)

    def _commit(
        self, partitions: list[int], inputs: Sequence[str], number: int, is_patch: bool
    ) -> None:
        receipts = [*inputs, f"revision-{number}"]
        revision = {
            "partitions": partitions,
            "receipts": receipts,
            "is_patch": is_patch,
        }
        self._manifest.write_once(json.dumps(revision))
        self._publish(**revision)

    def _publish(
        self, partitions: Sequence[int], receipts: Sequence[str], is_patch: bool
    ) -> None:
        if is_patch:
            metadata = [self.schema, self.partition_column, list(self.keys)]
            self._description.write_once(json.dumps(metadata))
        for partition in partitions:
            target = (
                self._patch_folder(partition) if is_patch else self._folder(partition)
            )
            replace_marker = Location(
                self.spark, f"{self._staging}/_replacing-{partition}"
            )
            if not is_patch and not replace_marker.exists():
                if Location(self.spark, target).exists():
                    overwrite_with_empty_table(self.spark, target)
                replace_marker.make_folder()
            staged = Location(
                self.spark, f"{self._staging}/{self.partition_column}={partition}"
            )
            staged.move_files_to(target)
        for name in receipts:
            self._receipt(name).write_once()

    @property
    def _unit(self) -> list[str]:
        """The merge key columns. A patch replaces all rows that match it on these columns."""
        return list(dict.fromkeys([self.partition_column, *self.keys]))

    @property
    def _staging(self) -> str:
        return f"{self.path}/_revision/rows"

    @property
    def _manifest(self) -> Location:
        return Location(self.spark, f"{self._staging}/_manifest.json")

    @property
    def _description(self) -> Location:
        return _metadata_location(self.spark, self.path)

    def _patch_folder(self, partition: int) -> str:
        return f"{self._folder(partition)}/_patches/rows"

    def _receipt(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/_applied/{name}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any Parquet table maintained by a job, applying its patches."""
    table = _load_patched_table(spark, path)
    return spark.read.parquet(path) if table is None else table.read()


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact a table's patches, if any, into its partitions."""
    if (table := _load_patched_table(spark, path)) is not None:
        table.compact()


def _load_patched_table(spark: SparkSession, path: str) -> RevisableTable | None:
    if not (metadata_file := _metadata_location(spark, path)).exists():
        return None
    schema, partition_column, keys = json.loads(metadata_file.read_text())
    return RevisableTable(spark, path, schema, partition_column, keys=keys)


def _metadata_location(spark: SparkSession, path: str) -> Location:
    """Locate the metadata file (schema, partition column, keys) written with the first patch."""
    return Location(spark, f"{path}/_table.json")
