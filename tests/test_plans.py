"""Test physical plans for pushdown, shuffle counts and disallowed operators."""

from __future__ import annotations

import re

import pytest

from milepost.catalog import named_queries, get_reference_sql
from milepost.jobs.exits import run_exit_job
from milepost.jobs.segments import run_segment_job
from milepost.jobs.speeding import run_speeding_job
from milepost.road import CONTROLLED_ZONE
from tests.support.comparing import assert_same_table, run_sql
from tests.support.worked_example import LINES, write_lines

QUERIES = named_queries()
ANALYSIS_QUERY_NAMES = [
    name for name, query in QUERIES.items() if ".plans." in query.__module__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_plan_has_no_cross_joins_or_python_udfs(
    spark, awkward_recording, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_recording))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_file_jobs_parse_each_line_once_and_aggregate_before_shuffling(
    spark, tmp_path, plan_of
):
    input_path = write_lines(tmp_path / "reports.csv", LINES)
    averages, fastest = run_segment_job(spark, input_path, segment=47)
    speeders = run_speeding_job(spark, input_path, check=CONTROLLED_ZONE)
    plans = [
        plan_of(df)
        for df in (run_exit_job(spark, input_path), averages, fastest, speeders)
    ]
    assert [count_shuffles(plan) for plan in plans] == [1, 1, 2, 3]
    for plan in plans:
        assert plan.count("RLIKE") == plan.count("split(") == 1
        assert "partial_" in plan.rsplit("Exchange ", 1)[1]


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("peak_exit_hour", "EqualTo(lane,4)", {"time_s", "xway", "lane"}),
        ("window_argmax", "EqualTo(seg,47)", {"time_s", "vid", "speed", "xway", "seg"}),
        (
            "watched_segment_leaders",
            "In(seg",
            {"time_s", "vid", "speed", "xway", "seg"},
        ),
        (
            "speeding_by_zone",
            "OrEqual(seg",
            {"time_s", "vid", "speed", "xway", "dir", "seg"},
        ),
        ("feed_outages", "IsNotNull(xway)", {"time_s", "xway"}),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, ordinary_recording, plan_of, name, pushed, columns
):
    plan = plan_of(QUERIES[name](spark, ordinary_recording), "formatted")
    assert pushed in re.search("PushedFilters: .*", plan).group()
    assert (
        set(re.findall(r"(\w+):\w", re.search("ReadSchema: .*", plan).group()))
        == columns
    )


@pytest.mark.parametrize(
    "name", ["hourly_expressway_summary", "traffic_rollup", "vehicle_trips"]
)
def test_reports_are_scanned_once(spark, ordinary_recording, plan_of, name):
    assert plan_of(QUERIES[name](spark, ordinary_recording)).count("FileScan") == 1


def test_trips_use_one_shuffle_without_hot_keys(spark, ordinary_recording, plan_of):
    assert (
        count_shuffles(plan_of(QUERIES["vehicle_trips"](spark, ordinary_recording)))
        == 1
    )


def test_leaders_apply_window_group_limit_before_shuffle(
    spark, ordinary_recording, plan_of
):
    plan = plan_of(QUERIES["watched_segment_leaders"](spark, ordinary_recording))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["vehicle_trips", "origin_destination_flows", "lane_usage"]
)
def test_reports_are_scanned_once_with_many_partitions_and_a_hot_key(
    spark, configure, awkward_recording, plan_of, name
):
    configure("spark.sql.shuffle.partitions", "200")
    result = QUERIES[name](spark, awkward_recording)
    scans = re.findall("Location: .*", plan_of(result, "formatted"))
    assert sum("position_reports" in scan for scan in scans) == 1
    assert any("milepost-crowded" in scan for scan in scans)
    assert_same_table(
        result, run_sql(get_reference_sql(QUERIES[name]), awkward_recording)
    )
