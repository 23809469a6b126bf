"""Run stages in order with checkpoints, so an interrupted run loses only the stage in progress."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import tables
from milepost.operators.digests import table_digest
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.storage import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to the documents, checkpointing each output as Parquet for the next stage.

    Outputs are written to ``work_dir``, or to scratch space by default. Reusing a directory resumes
    the run after its last completed stage. A directory used with different stages, document files
    or label files is rejected. Use a new directory after changing a stage's settings.
    """
    work_dir = work_dir or create_scratch_folder(spark, "stages")
    docs = tables.documents(spark, data_dir)
    manifest = {
        "stages": [name for name, _ in stages],
        "documents": _files_digest(docs),
    }
    if tables.has_labels(spark, data_dir):
        manifest["labels"] = _files_digest(tables.labels(spark, data_dir))
    _claim_work_dir(spark, work_dir, manifest)
    for stage_number, (name, stage) in enumerate(stages, start=1):
        commit_marker = Location(spark, f"{work_dir}/_finished-{stage_number}")
        if not commit_marker.exists():
            attempt_dir = f"{stage_number}-{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            commit_marker.write_once(attempt_dir)
        docs = spark.read.parquet(f"{work_dir}/{commit_marker.read_text()}")
    return docs


def _files_digest(df: DataFrame) -> str:
    return table_digest(df.select(*_FILE_METADATA_COLUMNS).distinct())


def _claim_work_dir(spark: SparkSession, work_dir: str, manifest: dict) -> None:
    manifest_file = Location(spark, f"{work_dir}/_run.json")
    manifest_file.write_once(json.dumps(manifest))
    if json.loads(manifest_file.read_text()) != manifest:
        raise FileExistsError(
            f"{work_dir} belongs to a run with other stages, documents or labels"
        )
