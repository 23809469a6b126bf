"""Tests that per-cell vehicle counts are exact and partition size stays bounded as input grows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from milepost.functions.times import MINUTE
from milepost.models.density import fit_speed_density
from milepost.operators import dealing
from milepost.operators.cells import aggregate_flow_cells
from tests.support.recordings import Report, make_reports_df


@pytest.mark.parametrize("minutes", [1000, 4000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, minutes):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)
    reports = [
        Report(time_s=minute * MINUTE + second, vid=vid, speed=speed)
        for minute in range(minutes)
        for second, vid, speed in [(0, 1, 10), (30, 1, 20), (40, 2, 30), (59, None, 41)]
    ]
    vehicle_count = count_distinct("vid").alias("n_vehicles")
    cells = aggregate_flow_cells(make_reports_df(spark, reports), MINUTE, vehicle_count)
    cells = cells.withColumn("task", spark_partition_id()).toPandas()
    metrics = cells[["n_reports", "mean_speed", "n_vehicles"]]
    assert metrics.to_numpy().tolist() == [[4, 25.25, 2]] * minutes
    assert cells.groupby("task").n_reports.sum().max() <= 750


def test_scan_stage_has_no_partial_aggregation(spark, awkward_recording, capsys):
    fit_speed_density(spark, awkward_recording).explain()
    stages = capsys.readouterr().out.split("Exchange ")
    assert len(stages) == 3
    assert "Aggregate" not in stages[-1]
