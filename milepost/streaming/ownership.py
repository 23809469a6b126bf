"""Bind a checkpoint to its run's settings and output directories to keep runs isolated."""

from __future__ import annotations

import json
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession

from milepost.sources.storage import Location, require_disjoint_paths
from milepost.sources.stored import overwrite_with_empty_table
from milepost.streaming.feed import Feed

# Name prefixes of the files and subdirectories that a job writes to an output directory.
_OUTPUT_PREFIXES = ("batch=", "part-", "_run-", "_SUCCESS", "_temporary")


class MixedRunsError(RuntimeError):
    """Raised when continuing would mix output from different runs or settings."""


def start_or_resume_run(
    spark: SparkSession,
    feed: Feed,
    settings: Mapping[str, object],
    *outputs: str | None,
    replace: bool = False,
) -> None:
    """Start a run if the feed's checkpoint is new; otherwise validate that it can be resumed.

    A new run requires empty outputs unless ``replace`` is set to overwrite previous job output. A
    resumed run requires the same ``settings``, and outputs that belong to it or are still empty.
    """
    require_disjoint_paths(spark, feed.folder, feed.checkpoint, *outputs)
    folders = [folder for folder in outputs if folder is not None]
    metadata_file = Location(spark, f"{feed.checkpoint}/run.json")
    if metadata_file.exists():
        run_metadata = json.loads(metadata_file.read_text())
        if run_metadata["settings"] != settings:
            raise MixedRunsError(
                f"the checkpoint is for {run_metadata['settings']}, not {settings}"
            )
    elif Location(spark, feed.checkpoint).names():
        raise MixedRunsError(
            f"{feed.checkpoint} holds something other than this job's checkpoint"
        )
    elif not Location(spark, feed.folder).exists():
        raise FileNotFoundError(f"there is no feed at {feed.folder}")
    else:
        run_metadata = {"id": uuid4().hex, "settings": settings}
        if replace:
            _replace_earlier_output(spark, folders)

    marker = f"_run-{run_metadata['id']}"
    for folder in folders:
        existing_names = set(Location(spark, folder).names()) - {"_SUCCESS"}
        if existing_names and marker not in existing_names:
            raise MixedRunsError(f"{folder} holds the output of another run")
    metadata_file.write_once(json.dumps(run_metadata))
    for folder in folders:
        Location(spark, f"{folder}/{marker}").write_once()


def _replace_earlier_output(spark: SparkSession, folders: list[str]) -> None:
    """Clear the directories, but only after verifying that they all contain only job output."""
    names_by_folder = {folder: Location(spark, folder).names() for folder in folders}
    for folder, names in names_by_folder.items():
        if unexpected_names := [
            name for name in names if not name.startswith(_OUTPUT_PREFIXES)
        ]:
            raise MixedRunsError(
                f"{folder} holds {unexpected_names[0]}, which is not the output of a job"
            )
    for folder in filter(names_by_folder.get, names_by_folder):
        overwrite_with_empty_table(spark, folder)
