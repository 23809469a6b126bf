"""Shared steps of the exit, speeding and segment jobs: decode, filter, aggregate by window, write."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milepost.functions.fields import Field
from milepost.operators.decode import decode_lines, with_validation_errors
from milepost.sources.scratch import cached, materialize
from milepost.sources.storage import require_disjoint_paths
from milepost.sources.stored import Transform
from milepost.sources.text import read_lines, write_csv


class Output(NamedTuple):
    """A job output: the transform applied to the job's aggregate, and an optional output path."""

    shape: Transform
    path: str | None


@dataclass(frozen=True)
class WindowJob:
    """A windowed aggregation over text files, defined once for both batch and streaming runs.

    ``settings`` holds the job name and every parameter that affects its results.
    """

    settings: Mapping[str, object]
    fields: Sequence[Field]
    keep: Column
    window_seconds: int
    per_window: Callable[[DataFrame, int], DataFrame]
    outputs: Sequence[Output]

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns that the job reads."""
        return [field.column for field in self.fields]

    @property
    def paths(self) -> list[str | None]:
        """The path of each output."""
        return [output.path for output in self.outputs]

    def aggregate(self, reports: DataFrame) -> DataFrame:
        """Aggregate the filtered reports by window. All outputs are derived from the result."""
        return self.per_window(reports, self.window_seconds)


def run_on_files(
    spark: SparkSession, job: WindowJob, input_path: str, quarantine: str | None
) -> list[DataFrame]:
    """Run a job over the files at ``input_path`` and return its outputs, in order.

    Without a ``quarantine`` path, an invalid line fails the run and leaves existing output
    unchanged. With one, invalid lines are written there as Parquet and the run continues.
    """
    require_disjoint_paths(spark, input_path, quarantine, *job.paths)

    def write_quarantine(rejected: DataFrame) -> None:
        rejected.write.mode("overwrite").parquet(quarantine)

    lines = read_lines(spark.read, input_path)
    with screened(
        lines, job, None if quarantine is None else write_quarantine
    ) as reports:
        aggregate = job.aggregate(reports)
        if quarantine is None and any(job.paths):
            # Force validation of every line before any output is overwritten.
            aggregate = materialize(aggregate, "checked")
        return write_outputs(aggregate, job.outputs)


def write_outputs(aggregate: DataFrame, outputs: Sequence[Output]) -> list[DataFrame]:
    """Write each output that has a path as CSV. Outputs without a path are returned unevaluated."""
    with cache_if_reused(aggregate, outputs) as shared_df:
        return [
            (
                transform(shared_df)
                if path is None
                else write_csv(transform(shared_df), path)
            )
            for transform, path in outputs
        ]


def cache_if_reused(
    aggregate: DataFrame, outputs: Sequence[Output]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the aggregate if it is written to multiple paths."""
    num_paths = sum(output.path is not None for output in outputs)
    return cached(aggregate) if num_paths > 1 else nullcontext(aggregate)


@contextmanager
def screened(
    lines: DataFrame, job: WindowJob, on_invalid: Callable[[DataFrame], None] | None
) -> Iterator[DataFrame]:
    """Pass invalid lines to ``on_invalid`` and yield the valid reports that match the job's filter.

    The input is scanned once. Only invalid lines and the typed fields of matching reports are
    cached, a small fraction of the input. If ``on_invalid`` is None, an invalid line fails any
    action on the reports.
    """
    decoded = decode_lines(lines, job.fields, strict=on_invalid is None)
    is_invalid = ~col("valid")
    typed_cols = ["delivery", *job.columns]
    if on_invalid is None:
        yield decoded.filter(job.keep).select(*typed_cols)
        return
    source_cols = [
        when(is_invalid, col(name)).alias(name) for name in ("file_name", "line")
    ]
    with cached(
        decoded.filter(is_invalid | job.keep).select("valid", *typed_cols, *source_cols)
    ) as cached_df:
        on_invalid(
            with_validation_errors(
                cached_df.filter(is_invalid).select(*lines.columns), job.fields
            )
        )
        yield cached_df.filter(~is_invalid).select(*typed_cols)
