"""Test batch jobs that write tables: ingest, export, resend upserts and incremental refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from milepost.catalog import get_reference_sql
from milepost.functions.fields import REPORT_COLUMNS
from milepost.jobs.export import export_reports
from milepost.jobs.ingest import BadLineError, load_reports
from milepost.jobs.refresh import (
    ChangedDeliveryError,
    apply_deliveries,
    describe_refresh,
)
from milepost.jobs.resends import merge_deliveries, merge_resent_reports
from milepost.sources import revisable
from milepost.sources.revisable import RevisableTable, compact_table, read_current
from milepost.sources.storage import Location
from milepost.sources.tables import position_reports, report_lines
from milepost.sources.text import read_lines
from tests.support.comparing import assert_rows, assert_same_table, run_sql
from tests.support.failures import Crash, crashing
from tests.support.files import rows_written
from tests.support.reading import with_read_counter
from tests.support.recordings import Report, frame, make_reports_df


def test_every_line_is_either_loaded_or_quarantined(spark, awkward_recording, tmp_path):
    lines = report_lines(spark, awkward_recording)
    for _ in range(2):
        table = load_reports(
            lines, str(tmp_path / "table"), quarantine=str(tmp_path / "bad")
        )
    quarantined = spark.read.parquet(str(tmp_path / "bad")).select("line_id")
    assert_rows(
        table.select("line_id").union(quarantined), lines.select("line_id").collect()
    )


def test_strict_load_fails_before_modifying_table(spark, tmp_path):
    path = str(tmp_path / "table")
    load_reports(frame(spark, [("1,2,3,4,5,6,7",)], "line string"), path)
    truncated_line = "1,2,3,4,5,6"  # Intentionally malformed.
    with pytest.raises(BadLineError, match="seg.*missing"):
        load_reports(frame(spark, [(truncated_line,)], "line string"), path)
    assert spark.read.parquet(path).count() == 1


def test_exported_files_are_sorted_by_time_and_round_trip(
    spark, ordinary_recording, tmp_path
):
    reports = position_reports(spark, ordinary_recording)
    export_dir = tmp_path / "export"
    export_reports(make_reports_df(spark, [Report(time_s=-1)]), str(export_dir))
    export_reports(reports.repartition(3), str(export_dir))
    for file in export_dir.rglob("*.csv"):
        times = [int(line.split(",")[0]) for line in file.read_text().splitlines()]
        assert times == sorted(times)
        assert {f"hour_start={time // 3600 * 3600}" for time in times} == {
            file.parent.name
        }
    loaded = load_reports(
        read_lines(spark.read, str(export_dir)), str(tmp_path / "table")
    )
    assert_rows(
        loaded.select(*REPORT_COLUMNS),
        reports.select(*REPORT_COLUMNS).dropna().collect(),
    )


def test_merge_is_order_independent_and_idempotent(spark, awkward_recording, tmp_path):
    reports = position_reports(spark, awkward_recording)
    delivery_ids = sorted(
        row.delivery for row in reports.select("delivery").distinct().collect()
    )
    for delivery_id in [*reversed(delivery_ids), delivery_ids[2]]:
        table = merge_deliveries(
            reports.filter(col("delivery") == delivery_id), str(tmp_path)
        )
    assert_same_table(
        table, run_sql(get_reference_sql(merge_resent_reports), awkward_recording)
    )


def test_merge_reads_initial_delivery_once_and_subsequent_delivery_twice(
    spark, tmp_path
):
    for expected_scans, first_id in [(1, 1), (2, 3)]:
        rows_read = spark.sparkContext.accumulator(0)
        reports = [Report(first_id, time_s=-1), Report(first_id + 1, time_s=3600)]
        table = merge_deliveries(
            with_read_counter(make_reports_df(spark, reports), rows_read), str(tmp_path)
        )
        assert rows_read.value == expected_scans * len(reports)
    assert_rows(
        table.select("time_s", "first_report_id", "report_id"),
        [(-1, 1, 3), (3600, 2, 4)],
    )


def test_merge_handles_empty_deliveries_nulls_and_duplicates(spark, tmp_path):
    def merge(*reports):
        table = merge_deliveries(
            make_reports_df(spark, reports), str(tmp_path / "table")
        )
        return table.select("first_report_id", "report_id", "speed")

    null_key_reports = [
        Report(7, xway=None),
        Report(8, vid=None),
        Report(9, time_s=None),
    ]
    resent = Report(2, speed=None)
    assert_rows(merge(), [])
    assert_rows(merge(*null_key_reports), [])
    assert_rows(merge(Report(1), resent, resent, *null_key_reports), [(1, 2, None)])
    assert_rows(merge(resent, *null_key_reports), [(1, 2, None)])
    assert_rows(merge(), [(1, 2, None)])


@pytest.mark.parametrize("hours_moved", [0, 1])
def test_next_merge_recovers_crashed_initial_merge(spark, tmp_path, hours_moved):
    first_delivery = make_reports_df(spark, [Report(1), Report(2, time_s=3600)])
    with crashing(
        Location, "move_files_to", before_call=hours_moved + 1
    ), pytest.raises(Crash):
        merge_deliveries(first_delivery, str(tmp_path))
    table = merge_deliveries(make_reports_df(spark, [Report(3)]), str(tmp_path))
    assert_rows(table.select("first_report_id", "report_id"), [(1, 3), (2, 2)])


def test_merge_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    merge_deliveries(
        make_reports_df(spark, [Report(time_s=0), Report(time_s=3600)]), str(tmp_path)
    )
    original_files = sorted((tmp_path / "hour_start=0").iterdir())
    merge_deliveries(
        make_reports_df(spark, [Report(9, time_s=3600, speed=None)]), str(tmp_path)
    )
    assert sorted((tmp_path / "hour_start=0").iterdir()) == original_files
    parquet_df = spark.read.parquet(str(tmp_path)).select(
        "time_s", "report_id", "speed"
    )
    assert_rows(parquet_df, [(0, 1, 50), (3600, 9, None)])


def test_merge_recovers_from_crash_during_partition_overwrite(spark, tmp_path):
    merge_deliveries(make_reports_df(spark, [Report(1, vid=1)]), str(tmp_path))
    second_delivery = make_reports_df(spark, [Report(2, vid=2)])
    with crashing(RevisableTable, "_publish", before_call=1), pytest.raises(Crash):
        merge_deliveries(second_delivery, str(tmp_path))
    for file in (tmp_path / "hour_start=0").iterdir():
        file.unlink()
    assert_rows(
        merge_deliveries(second_delivery, str(tmp_path)).select("vid"), [(1,), (2,)]
    )


@pytest.mark.parametrize("markers_written", [0, 1, 2, 3])
def test_refresh_applies_each_delivery_exactly_once_after_crash(
    spark, tmp_path, markers_written
):
    old = [Report(delivery=0, vid=1, speed=10), Report(delivery=0, vid=2, speed=20)]
    new = [Report(delivery=5, vid=2, speed=41), Report(delivery=6, vid=3, speed=30)]
    apply_deliveries(make_reports_df(spark, old), str(tmp_path))
    with crashing(
        Location, "write_once", before_call=markers_written + 1
    ), pytest.raises(Crash):
        apply_deliveries(make_reports_df(spark, new), str(tmp_path))
    for retry_reports in (new, old + new):
        table = apply_deliveries(make_reports_df(spark, retry_reports), str(tmp_path))
        assert_rows(
            describe_refresh(table, 5).drop("hour_start", "xway", "seg"),
            [
                (1, 1, 10, 10, "untouched"),
                (2, 2, 30, 20, "updated"),
                (3, 1, 30, None, "inserted"),
            ],
        )


def test_refresh_applies_remainder_of_partial_delivery(spark, tmp_path):
    partial = [Report(1, speed=10)]
    remainder = [Report(2, speed=90)]
    apply_deliveries(make_reports_df(spark, partial), str(tmp_path))
    for _ in range(2):
        table = apply_deliveries(
            make_reports_df(spark, partial + remainder), str(tmp_path)
        )
        assert_rows(
            table.select("n_reports", "avg_speed", "old_avg_speed"), [(2, 50, 10)]
        )


def test_refresh_rejects_non_append_changes_to_delivery(spark, tmp_path):
    apply_deliveries(make_reports_df(spark, [Report(5)]), str(tmp_path))
    for changed in ([Report(4), Report(5)], [Report(5, speed=7)], [Report(6, vid=2)]):
        with pytest.raises(ChangedDeliveryError):
            apply_deliveries(make_reports_df(spark, changed), str(tmp_path))


def test_refresh_preserves_old_average_of_unchanged_rows(spark, tmp_path):
    for delivery_id, report in enumerate(
        [Report(speed=10), Report(speed=30), Report(vid=2)]
    ):
        delivery = make_reports_df(spark, [report._replace(delivery=delivery_id)])
        table = apply_deliveries(delivery, str(tmp_path))
    assert_rows(
        table.select("vid", "avg_speed", "old_avg_speed"), [(1, 20, 10), (2, 50, None)]
    )


@pytest.mark.parametrize("job", [merge_deliveries, apply_deliveries])
def test_small_delivery_has_bounded_write_amplification(
    spark, ordinary_recording, tmp_path, job
):
    reports = position_reports(spark, ordinary_recording)
    is_sampled = F.abs(F.hash("report_id")) % 2000 == 0
    reports = reports.withColumn(
        "delivery", when(is_sampled, 9).otherwise(col("delivery"))
    )
    path = str(tmp_path / "table")
    job(reports.filter(~is_sampled), path)
    with rows_written(tmp_path / "table") as row_counts:
        job(reports.filter(is_sampled), path)
    assert 0 < sum(row_counts) <= 2 * reports.filter(is_sampled).count()

    rebuilt = job(reports, str(tmp_path / "rebuilt")).drop("old_avg_speed").toArrow()
    assert_same_table(read_current(spark, path).select(*rebuilt.column_names), rebuilt)
    compact_table(spark, path)
    parquet_df = spark.read.schema(read_current(spark, path).schema).parquet(path)
    assert_same_table(parquet_df.select(*rebuilt.column_names), rebuilt)


def test_recovers_partially_published_patch_and_compacts_old_patches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisable, "MAX_PATCH_REVISIONS", 2)

    def apply_delivery(delivery_id, vids):
        reports = [
            Report(delivery=delivery_id, vid=v, time_s=t)
            for v in vids
            for t in (0, 3600)
        ]
        table = apply_deliveries(make_reports_df(spark, reports), str(tmp_path))
        return table.filter("n_reports > 1").select("vid", "n_reports")

    apply_delivery(0, range(100))
    with crashing(Location, "move_files_to", before_call=2), pytest.raises(Crash):
        apply_delivery(1, [7])
    assert_rows(apply_delivery(1, [7]), [(7, 2)] * 2)
    assert_rows(apply_delivery(2, [7]), [(7, 3)] * 2)
    assert list(tmp_path.glob("*/_patches"))
    assert_rows(apply_delivery(3, [7]), [(7, 4)] * 2)
    assert not list(tmp_path.glob("*/_patches"))
