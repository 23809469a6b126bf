"""Shared fixtures for the Spark session and the test recordings."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from milepost.session import start_session
from milepost.streaming.feed import Feed
from tests.support.recordings import generate_edge_case_tables, write_recording


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return start_session(settings)


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of recordings")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary_recording(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_recording(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_recording(tmp_path_factory) -> str:
    return write_recording(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_recording(tmp_path_factory) -> str:
    return write_recording(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(str(tmp_path / "feed"), str(tmp_path / "checkpoint"))
