"""Run traffic jobs, table maintenance and named queries from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from milepost.catalog import named_queries
from milepost.jobs.exits import exit_job
from milepost.jobs.export import export_reports
from milepost.jobs.ingest import load_reports
from milepost.jobs.refresh import apply_deliveries
from milepost.jobs.resends import merge_deliveries
from milepost.jobs.segments import segment_job
from milepost.jobs.speeding import speeding_job
from milepost.jobs.windowed import WindowJob, run_on_files
from milepost.road import SpeedCheck, require_integer
from milepost.session import start_session
from milepost.sources.revisable import compact_table
from milepost.sources.storage import require_disjoint_paths
from milepost.sources.tables import POSITION_REPORTS_SCHEMA
from milepost.sources.text import read_lines
from milepost.streaming import breakdowns, loading, ramps, stragglers, totals, vehicles
from milepost.streaming.feed import Feed
from milepost.streaming.file_jobs import run_on_feed


class _TableJob(NamedTuple):
    """A job that writes a directory, with the names of its integer and config-table parameters."""

    run: Callable[..., DataFrame]
    summary: str
    integers: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()


_MAINTENANCE_JOBS = {
    "export": _TableJob(export_reports, "write typed reports to hourly text folders"),
    "merge": _TableJob(
        merge_deliveries, "merge deliveries into one version of each report"
    ),
    "refresh": _TableJob(
        apply_deliveries, "add deliveries to stored hourly vehicle averages"
    ),
}

_STREAMING_TABLE_JOBS = {
    "loaded": _TableJob(
        loading.keep_loading, "text files as typed reports, quarantine and ledger"
    ),
    "distinct-reports": _TableJob(
        loading.keep_distinct_reports, "reports without their copies"
    ),
    "late-reports": _TableJob(
        stragglers.keep_late_reports, "what the speeding stream drops"
    ),
    "exit-counts": _TableJob(
        totals.keep_exit_counts, "hourly exit counts, revised at any time"
    ),
    "positions": _TableJob(
        vehicles.keep_latest_positions, "each vehicle's last known position"
    ),
    "sessions": _TableJob(vehicles.keep_sessions, "each vehicle's unbroken stays"),
    "breakdowns": _TableJob(
        breakdowns.keep_breakdown_alerts, "one alert per stopped vehicle"
    ),
    "ramp-matches": _TableJob(
        ramps.keep_ramp_matches, "entries with the exits that follow them"
    ),
    "closed-hours": _TableJob(
        stragglers.keep_closed_hours,
        "final hourly exit counts",
        integers=("wait_seconds",),
    ),
    "fastest-vehicles": _TableJob(
        vehicles.keep_fastest_vehicles,
        "each hour's leader on a segment",
        integers=("segment",),
    ),
    "sliding-speeds": _TableJob(
        totals.keep_sliding_speeds,
        "five-minute speeds on watched segments",
        tables=("watched",),
    ),
    "zone-compliance": _TableJob(
        totals.keep_zone_compliance,
        "hourly readings over each zone's limit",
        tables=("zones",),
    ),
}

_PATH_OPTIONS = ("input", "output", "quarantine", "checkpoint")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments before starting Spark, then run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = start_session()
    require_disjoint_paths(
        spark, *(getattr(args, option, None) for option in _PATH_OPTIONS)
    )
    args.handler(spark, args)


def integer(text: str) -> int:
    """Parse an argument as a 32-bit integer."""
    require_integer("the value", int(text))
    return int(text)


def positive_integer(text: str) -> int:
    """Parse an argument as a positive 32-bit integer."""
    require_integer("the value", int(text), minimum=1)
    return int(text)


class _Subcommands:
    """Helper for registering subcommands on an argument parser."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(self, name: str, summary: str, **defaults: object) -> ArgumentParser:
        parser = self._choices.add_parser(name, help=summary, description=summary)
        parser.set_defaults(**defaults)
        return parser

    def group(self, name: str, summary: str) -> _Subcommands:
        return _Subcommands(self.add(name, summary))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="milepost", description=__doc__)
    commands = _Subcommands(parser)
    _add_file_jobs(commands, _run_file_job)
    _add_maintenance_jobs(commands)
    stream_commands = commands.group("stream", "run a file job on arriving files")
    for stream_parser in _add_file_jobs(stream_commands, _stream_file_job):
        _add_checkpoint(stream_parser)
        stream_parser.add_argument(
            "--end-of-input", action="store_true", help="close all windows"
        )
    _add_streaming_table_jobs(
        commands.group("keep", "bring a live table up to date with a feed")
    )
    _add_queries(commands.group("query", "answer a named query from a recording"))
    return parser


def _add_file_jobs(commands: _Subcommands, handler: Callable) -> list[ArgumentParser]:
    exits = commands.add(
        "exits", "count exit-lane reports per hour", define=_define_exit_job
    )
    speeding = commands.add(
        "speeding", "list speeders per window", define=_define_speeding_job
    )
    segment = commands.add(
        "segment", "average speeds on one segment", define=_define_segment_job
    )
    for parser in (exits, speeding, segment):
        parser.set_defaults(handler=handler)
        _add_text_input(parser)

    exits.add_argument("--output", help="CSV folder for the counts")

    speeding.add_argument("--output", help="CSV folder for the lists of speeders")
    speeding.add_argument("--speed-limit", type=integer, required=True)
    speeding.add_argument("--window-seconds", type=positive_integer, required=True)
    speeding.add_argument("--start-segment", type=integer, required=True)
    speeding.add_argument("--end-segment", type=integer, required=True)

    segment.add_argument(
        "--averages", help="CSV folder for every vehicle's hourly average"
    )
    segment.add_argument("--fastest", help="CSV folder for each hour's fastest vehicle")
    segment.add_argument("--segment", type=integer, required=True)
    return [exits, speeding, segment]


def _add_maintenance_jobs(commands: _Subcommands) -> None:
    load = commands.add("load", "decode text files into a typed table", handler=_load)
    _add_text_input(load)
    load.add_argument("--output", required=True, help="folder of the typed table")
    compact = commands.add(
        "compact", "work a table's patches into its files", handler=_compact
    )
    compact.add_argument("--output", required=True, help="folder of the table")
    for name, job in _MAINTENANCE_JOBS.items():
        parser = commands.add(name, job.summary, handler=_run_maintenance_job, job=job)
        parser.add_argument(
            "--input", required=True, help="Parquet files of typed reports"
        )
        parser.add_argument(
            "--output", required=True, help="folder to write or bring up to date"
        )


def _add_streaming_table_jobs(commands: _Subcommands) -> None:
    for name, job in _STREAMING_TABLE_JOBS.items():
        parser = commands.add(
            name, job.summary, handler=_run_streaming_table_job, job=job
        )
        parser.add_argument(
            "--input", required=True, help="folder that files arrive in"
        )
        parser.add_argument("--output", required=True, help="folder of the table")
        parser.add_argument(
            "--max-bytes-per-batch", type=int, help="take a backlog in portions"
        )
        _add_checkpoint(parser)
        for parameter in job.integers:
            parser.add_argument(
                f"--{parameter.replace('_', '-')}", type=integer, required=True
            )
        for parameter in job.tables:
            parser.add_argument(
                f"--{parameter}", required=True, help="Parquet table of settings"
            )


def _add_queries(commands: _Subcommands) -> None:
    for name, query in named_queries().items():
        parser = commands.add(
            name, inspect.getdoc(query), handler=_run_query, query=query
        )
        parser.add_argument(
            "--input", required=True, help="folder with the recording's tables"
        )
        parser.add_argument(
            "--output", help="Parquet folder to replace with the answer"
        )


def _add_text_input(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="text files of reports")
    parser.add_argument(
        "--quarantine", help="folder for bad lines; without it they fail the job"
    )


def _add_checkpoint(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder in which progress is kept"
    )


def _define_exit_job(args: Namespace) -> WindowJob:
    return exit_job(args.output)


def _define_speeding_job(args: Namespace) -> WindowJob:
    settings = (
        args.speed_limit,
        args.window_seconds,
        args.start_segment,
        args.end_segment,
    )
    return speeding_job(SpeedCheck(*settings), args.output)


def _define_segment_job(args: Namespace) -> WindowJob:
    return segment_job(args.segment, args.averages, args.fastest)


def _run_file_job(spark: SparkSession, args: Namespace) -> None:
    job = args.define(args)
    results = run_on_files(spark, job, args.input, args.quarantine)
    if not any(job.paths):
        for result in results:
            _preview(result)


def _stream_file_job(spark: SparkSession, args: Namespace) -> None:
    feed = Feed(args.input, args.checkpoint)
    run_on_feed(spark, args.define(args), feed, args.quarantine, args.end_of_input)


def _load(spark: SparkSession, args: Namespace) -> None:
    load_reports(
        read_lines(spark.read, args.input), args.output, quarantine=args.quarantine
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    compact_table(spark, args.output)


def _run_maintenance_job(spark: SparkSession, args: Namespace) -> None:
    args.job.run(
        spark.read.schema(POSITION_REPORTS_SCHEMA).parquet(args.input), args.output
    )


def _run_streaming_table_job(spark: SparkSession, args: Namespace) -> None:
    feed = Feed(args.input, args.checkpoint, args.max_bytes_per_batch)
    int_params = {name: getattr(args, name) for name in args.job.integers}
    config_tables = {
        name: spark.read.parquet(getattr(args, name)) for name in args.job.tables
    }
    args.job.run(spark, feed, args.output, **int_params, **config_tables)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = args.query(spark, args.input)
    if args.output is None:
        _preview(result)
    else:
        result.write.mode("overwrite").parquet(args.output)


def _preview(result: DataFrame) -> None:
    result.show(truncate=80)
