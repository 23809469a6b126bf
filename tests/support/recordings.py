"""Builders for small test recordings. All data, including the corrupted lines, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.sources import tables

SCHEMAS = {
    "position_reports": tables.POSITION_REPORTS_SCHEMA,
    "report_lines": tables.REPORT_LINES_SCHEMA,
    "speed_zones": tables.SPEED_ZONES_SCHEMA,
    "watched_segments": tables.WATCHED_SEGMENTS_SCHEMA,
}
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


class Report(NamedTuple):
    """A typed position report whose defaults pass the filters of the speeding and segment jobs."""

    report_id: int = 0
    delivery: int = 0
    time_s: int | None = 0
    vid: int | None = 1
    speed: int | None = 50
    xway: int | None = 0
    lane: int | None = 2
    dir: int | None = 0
    seg: int | None = 47


def arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, ddl))


def assign_report_ids(reports: Iterable[Report], start: int = 1) -> list[Report]:
    """Fill in missing report ids from each report's position, counting from ``start``."""
    return [
        r._replace(report_id=r.report_id or n) for n, r in enumerate(reports, start)
    ]


def make_reports_df(spark: SparkSession, reports: Iterable[Report]) -> DataFrame:
    return frame(spark, assign_report_ids(reports), tables.POSITION_REPORTS_SCHEMA)


def write_recording(folder: Path, **rows: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        pq.write_table(arrow_table(rows.get(name, []), ddl), folder / f"{name}.parquet")
    return str(folder)


def read_reports(recording: str, *required_cols: str) -> pd.DataFrame:
    """Read reports with no nulls in ``required_cols``, for computing brute-force references."""
    reports = pd.read_parquet(f"{recording}/position_reports.parquet").dropna(
        subset=required_cols
    )
    return reports.astype(dict.fromkeys(required_cols, "int64"))


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate dense traffic around time zero with a hot key, many duplicates and every fault."""
    rng = random.Random(seed)
    readings = [
        *_generate_journeys(rng),
        *_generate_accidents(rng),
        *_generate_shared_id_reports(rng),
    ]
    reports = _simulate_arrivals(
        rng, [_maybe_inject_fault(rng, reading) for reading in readings]
    )
    lines = [
        (
            n * 3,
            report.delivery,
            f"c{n % 3}-d{report.delivery}.csv",
            _format_line(rng, report),
        )
        for n, report in enumerate(reports)
    ]
    last_delivery = max(report.delivery for report in reports)
    lines += [
        (-1 - n, last_delivery, "Odd name #1.csv", text)
        for n, text in enumerate(_EXTREME_LINES)
    ]
    lines.append((-100, last_delivery + 7, "only-marked.csv", "\ufeff10,1,50,0,4,0,47"))
    reports += [next(r for r in reports if r.lane == 4 and None not in r)] * 1500
    rng.shuffle(reports)
    return {
        "position_reports": reports,
        "report_lines": lines,
        "speed_zones": _ZONES,
        "watched_segments": [(1, 47), (2, 47), (3, None), (4, 52), (5, 140), (6, -1)],
    }


_ZONES = [
    (1, 45, 30, 45, 60),
    (2, 45, 30, 45, 60),
    (3, 60, 70, 47, 47),
    (4, -5, 7, -(2**31), 2**31 - 1),
    (5, 50, 900, 50, 5000),
    (6, 50, 60, 58, 49),
    (7, 45, 0, 45, 50),
    (8, 45, -30, 45, 50),
    (9, None, 30, 40, 44),
    (10, 60, 120, 40, None),
]

_EXTREME_LINES = [
    f"{2**63 - 1},{2**31 - 1},{2**31 - 1},0,4,0,47",
    f"{2**63 - 1},{-(2**31)},{2**31 - 1},0,4,0,47",
    f"{2**63 - 2},{-(2**31)},{2**31 - 1},0,4,0,47",
    f"{-(2**63)},1,50,0,4,0,47",
    f"{2**63},1,50,0,4,0,47",
    "-62135596800,1,50,0,4,0,47",
    "253402300800,1,50,0,4,0,47",
    "time,vid,speed,xway,lane,dir,seg",
    "10;1;50;0;4;0;47",
    "10,1,50,0,4,0,47\r",
    "10,1,50,0,4,0,47,note\r10,1,50,0,4,0,47",
    "10,1,50,0,4,0,47," + "trace," * 9000,
    "",
]

_MALFORMED_FIELDS = ["", " {}", "{} ", '"{}"', "{}.0", "x", "\u0664", "9" * 20]
_MALFORMED_FIELDS += ["+{}", "000{}", "\ufeff{}"]


def _generate_journeys(rng: random.Random) -> Iterator[Report]:
    for _ in range(110):
        vehicle = Report(
            vid=rng.choice([*range(1, 60), -7, 70_000, 2**40]), xway=rng.randrange(2)
        )
        direction = rng.choice([0, 0, 1])
        base_speed = rng.choice([15, 44, 47, 70, 95])
        time = rng.randrange(-5000, 5000)
        position = 62.0 if direction else rng.uniform(38, 46)
        lanes = [
            0,
            *rng.choices([1, 2, 3], k=rng.randrange(50)),
            *[4] * rng.randrange(3),
        ]
        for lane in lanes:
            speed = base_speed + rng.randint(-5, 5)
            yield vehicle._replace(
                time_s=time, speed=speed, lane=lane, dir=direction, seg=int(position)
            )
            interval = rng.choices(
                [30, 10, 0, 45, 46, 120, 121], [60, 20, 1, 2, 2, 1, 1]
            )[0]
            time += interval
            position += speed * interval / 3600 * (-1 if direction else 1)


def _generate_accidents(rng: random.Random) -> Iterator[Report]:
    for accident in range(14):
        location = Report(
            xway=rng.randrange(2), dir=rng.randrange(2), seg=rng.randrange(45, 60)
        )
        start = rng.choice([-3700, -100, 3500, rng.randrange(-5000, 5000)])
        for vid in range(100 + 3 * accident, 103 + 3 * accident):
            for step in range(rng.randrange(2, 25)):
                yield location._replace(vid=vid, time_s=start + 25 * step, speed=0)


def _generate_shared_id_reports(rng: random.Random) -> Iterator[Report]:
    for _ in range(2000):
        yield Report(
            time_s=rng.choice(
                [17, rng.randrange(-900, 900), rng.randrange(-5000, 40_000)]
            ),
            vid=0,
            speed=rng.choice([0, 20, 60, 99, None]),
            lane=rng.randrange(5),
            dir=rng.choice([0, 0, 0, 1]),
            seg=rng.choice([44, 45, 46, 47, 60]),
        )


def _maybe_inject_fault(rng: random.Random, reading: Report) -> Report:
    if rng.random() < 0.04:
        return reading._replace(**{rng.choice(Report._fields[2:]): None})
    if rng.random() < 0.03:
        invalid_value = rng.choice([-1, -8, 255, 2**31 - 1, -(2**31)])
        return reading._replace(
            **{rng.choice(["speed", "lane", "dir", "seg"]): invalid_value}
        )
    return reading


def _simulate_arrivals(rng: random.Random, readings: list[Report]) -> list[Report]:
    """Order readings by simulated arrival time, with some late, resent, revised or duplicated."""
    resent = [
        r._replace(speed=rng.choice([r.speed, 0, 33]))
        for r in rng.sample(readings, 300)
    ]
    delays = rng.choices(
        [0, 40, 700, 5000], [85, 5, 5, 5], k=len(readings) + len(resent)
    )
    arrivals = [
        ((r.time_s or 0) + delay, r) for r, delay in zip([*readings, *resent], delays)
    ]
    reports = [
        reading._replace(
            report_id=n * 1009 - 5000, delivery=min(arrival_time // 3100, 3) * 3
        )
        for n, (arrival_time, reading) in enumerate(
            sorted(arrivals, key=lambda pair: pair[0])
        )
    ]
    return reports + rng.sample(reports, 100)


def _format_line(rng: random.Random, report: Report) -> str:
    fields = ["" if value is None else str(value) for value in report[2:]]
    if rng.random() < 0.1:
        position = rng.randrange(len(fields))
        fields[position] = rng.choice(_MALFORMED_FIELDS).format(fields[position])
    if rng.random() < 0.02:
        fields = fields[: rng.randrange(len(fields))]
    return ",".join(
        fields + rng.choice([[], [], ["123"], ["", ""], ['"fog', ' light"']])
    )
