"""Test that intermediate data uses the shared checkpoint directory, which clusters require."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from milepost.sources.scratch import materialize, create_scratch_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_is_unique_per_call(spark):
    assert create_scratch_folder(spark, "test") != create_scratch_folder(spark, "test")


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
