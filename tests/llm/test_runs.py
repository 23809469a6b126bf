"""Tests for resuming pipeline runs and rejecting changed inputs."""

from __future__ import annotations

from unittest.mock import Mock

import pandas as pd
import pytest

from milepost.llm.runs import run_stages
from milepost.sources.storage import Location
from tests.support.comparing import assert_rows
from tests.support.failures import Crash, crashing


def write_documents(data_dir, count):
    pd.DataFrame({"doc_id": range(count)}).to_parquet(data_dir / "documents.parquet")
    return str(data_dir)


def make_filter_stages(*conditions):
    return [
        (
            f"filter_{n}",
            Mock(
                side_effect=lambda _, docs, __, condition=condition: docs.where(
                    condition
                )
            ),
        )
        for n, condition in enumerate(conditions)
    ]


def test_resume_reruns_only_the_unfinished_stage(spark, tmp_path):
    stages = make_filter_stages("doc_id % 2 = 0", "doc_id > 2")
    dirs = write_documents(tmp_path, 8), str(tmp_path / "work")
    with crashing(Location, "write_once", before_call=3), pytest.raises(Crash):
        run_stages(spark, stages, *dirs)
    assert_rows(run_stages(spark, stages, *dirs), [(4,), (6,)])
    assert [stage.call_count for _, stage in stages] == [1, 2]


def test_rejects_work_dir_of_another_run(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    run_stages(
        spark, make_filter_stages("true"), write_documents(tmp_path, 2), work_dir
    )
    with pytest.raises(FileExistsError):
        run_stages(spark, make_filter_stages("true", "true"), str(tmp_path), work_dir)
    with pytest.raises(FileExistsError):
        run_stages(
            spark, make_filter_stages("true"), write_documents(tmp_path, 3), work_dir
        )


def test_rejects_changed_labels(spark, tmp_path):
    dirs = write_documents(tmp_path, 2), str(tmp_path / "work")
    pd.DataFrame({"doc_id": [0], "quality": [1]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    for _ in range(2):
        run_stages(spark, make_filter_stages("true"), *dirs)
    pd.DataFrame({"doc_id": [0, 1], "quality": [0, 1]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    with pytest.raises(FileExistsError):
        run_stages(spark, make_filter_stages("true"), *dirs)


def test_empty_stage_output_preserves_schema(spark, tmp_path):
    assert_rows(
        run_stages(
            spark,
            make_filter_stages("false", "doc_id > 0"),
            write_documents(tmp_path, 2),
        ),
        [],
    )
