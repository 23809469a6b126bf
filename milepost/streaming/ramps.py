"""Match each entry-ramp report to the same vehicle's exit, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, present
from milepost.functions.times import HOUR, hour_start
from milepost.operators.asof import with_next_exit
from milepost.road import ENTRY_LANE, EXIT_LANE
from milepost.sources.revisable import RevisableTable
from milepost.sources.stored import AppendTable
from milepost.streaming.feed import Feed, run_available
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import replay_with_restart

_JOURNEY_KEYS = ("xway", "vid", "dir")
_EXITS_SCHEMA = "report_id bigint, xway bigint, vid bigint, dir int, time_s bigint, seg int, hour_start bigint"
_MATCHES_SCHEMA = (
    "report_id bigint, xway bigint, vid bigint, entry_time bigint, entry_seg int, "
    "exit_time bigint, exit_seg int, dir int, hour_start bigint"
)


def keep_ramp_matches(spark: SparkSession, feed: Feed, table_path: str) -> DataFrame:
    """Maintain and return a table of entries, each with its first exit within an hour, if any.

    A stream-stream join cannot retract a match when an earlier exit arrives late, or wait
    indefinitely. Exits are therefore stored with the checkpoint, partitioned by hour, and each
    batch recomputes its vehicles' matches for every affected hour and the hour before it.
    """
    start_or_resume_run(spark, feed, {"job": "ramp-matches"}, table_path)
    exits = AppendTable(spark, f"{feed.checkpoint}/exits", _EXITS_SCHEMA, "hour_start")
    matches = RevisableTable(
        spark, table_path, _MATCHES_SCHEMA, "hour_start", keys=_JOURNEY_KEYS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        exits.append(batch.filter(in_exit_lane()), batch_id)
        entry_hours = {
            hour - offset
            for hour in matches.partitions_of(batch)
            for offset in (0, HOUR)
        }
        candidate_exits = exits.read(
            {hour + offset for hour in entry_hours for offset in (0, HOUR)}
        )
        matches.revise(
            entry_hours,
            lambda existing, filter_by_keys: _match_entries_to_exits(
                existing, batch, filter_by_keys(candidate_exits)
            ),
            batch,
        )

    is_ramp_report = col("lane").isin(ENTRY_LANE, EXIT_LANE) & present(
        "time_s", "seg", *_JOURNEY_KEYS
    )
    reports = (
        feed.reports(spark)
        .filter(is_ramp_report)
        .withColumn("hour_start", hour_start())
    )
    run_available(reports, process_batch, f"{feed.checkpoint}/query")
    return matches.read().drop("dir", "hour_start")


def _match_entries_to_exits(
    existing_matches: DataFrame, batch: DataFrame, exits: DataFrame
) -> DataFrame:
    existing_entries = existing_matches.drop("exit_time", "exit_seg")
    new_entries = batch.filter(~in_exit_lane()).withColumnsRenamed(
        {"time_s": "entry_time", "seg": "entry_seg"}
    )
    entries = existing_entries.unionByName(
        new_entries.select(*existing_entries.columns)
    )
    return with_next_exit(
        entries,
        exits,
        _JOURNEY_KEYS,
        time="entry_time",
        identity="report_id",
        seconds_later=(1, HOUR),
    )


@query
def stream_entry_exit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry-ramp report with its next exit, matched incrementally from a stream."""
    return replay_with_restart(spark, data_dir, keep_ramp_matches)
