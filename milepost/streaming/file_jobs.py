"""Streaming versions of the exit, speeding and segment jobs over text files.

Results match the batch jobs, except that a report is dropped as late if an earlier delivery had a
qualifying report from a later window. Each window is appended to CSV once, when it closes.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.catalog import query
from milepost.jobs.exits import exit_job
from milepost.jobs.segments import SegmentResults, segment_job
from milepost.jobs.speeding import speeding_job
from milepost.jobs.windowed import WindowJob, cache_if_reused, screened
from milepost.road import CONTROLLED_ZONE, MONITORED_SEGMENT, SpeedCheck
from milepost.sources.replay import write_line_deliveries
from milepost.sources.scratch import materialize, create_scratch_folder
from milepost.sources.stored import AppendTable
from milepost.sources.tables import report_lines
from milepost.streaming.closing import (
    WindowedAggregation,
    StreamSource,
    run_windowed_aggregation,
)
from milepost.streaming.feed import Feed
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import feed_of_lines


def stream_exit_job(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    *,
    quarantine: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Append exit-lane counts for closed hourly windows; see :func:`run_on_feed`."""
    (counts,) = run_on_feed(
        spark, exit_job(output_path), feed, quarantine, end_of_input
    )
    return counts


def stream_speeding_job(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    *,
    check: SpeedCheck,
    quarantine: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Append speeding vehicles for closed windows; see :func:`run_on_feed`."""
    job = speeding_job(check, output_path)
    (speeders,) = run_on_feed(spark, job, feed, quarantine, end_of_input)
    return speeders


def stream_segment_job(
    spark: SparkSession,
    feed: Feed,
    averages_path: str | None = None,
    fastest_path: str | None = None,
    *,
    segment: int,
    quarantine: str | None = None,
    end_of_input: bool = False,
) -> SegmentResults:
    """Append average speeds and fastest vehicles for closed hours; see :func:`run_on_feed`."""
    job = segment_job(segment, averages_path, fastest_path)
    return SegmentResults(*run_on_feed(spark, job, feed, quarantine, end_of_input))


def run_on_feed(
    spark: SparkSession,
    job: WindowJob,
    feed: Feed,
    quarantine: str | None,
    end_of_input: bool,
) -> list[DataFrame | None]:
    """Run a job over the feed's new files and return the current contents of each output.

    A new checkpoint starts a fresh run and overwrites all previous output. An existing checkpoint
    resumes its run, even if it stopped between two output writes, and rejects changed settings.
    An invalid line fails the run unless a ``quarantine`` path is set. ``end_of_input`` also
    flushes the windows that are still open.
    """
    start_or_resume_run(spark, feed, job.settings, quarantine, *job.paths, replace=True)

    def open_valid_reports(
        files: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        def write_to_quarantine(rejected: DataFrame) -> None:
            AppendTable(spark, quarantine, rejected.schema.toDDL()).append(
                rejected, batch_id
            )

        return screened(
            feed.lines_of(files),
            job,
            None if quarantine is None else write_to_quarantine,
        )

    schema = ", ".join(
        ["delivery int", *(f"{f.column} {f.sql_type}" for f in job.fields)]
    )
    empty_aggregate = job.aggregate(spark.createDataFrame([], schema))
    tables = {
        path: AppendTable(
            spark, path, transform(empty_aggregate).schema.toDDL(), file_format="csv"
        )
        for transform, path in job.outputs
        if path is not None
    }

    def append_closed_windows(closed_windows: DataFrame, batch_id: int) -> None:
        if not tables:
            closed_windows.write.format("noop").mode("append").save()
        with cache_if_reused(closed_windows, job.outputs) as aggregates:
            for transform, path in job.outputs:
                if path in tables:
                    tables[path].append(transform(aggregates), batch_id)

    source = StreamSource(feed.in_one_batch().files(spark), schema, open_valid_reports)
    aggregation = WindowedAggregation(job.aggregate, job.window_seconds)
    run_windowed_aggregation(
        source,
        aggregation,
        append_closed_windows,
        feed.checkpoint,
        end_of_input=end_of_input,
    )
    return [tables[path].read() if path in tables else None for path in job.paths]


@query
def stream_exit_lane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly exit-lane counts from the replayed files, dropping late reports."""
    feed, output_path = feed_of_lines(spark, data_dir)
    return stream_exit_job(
        spark,
        feed,
        f"{output_path}/counts",
        quarantine=f"{output_path}/quarantine",
        end_of_input=True,
    )


@query
def stream_speeding_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speeding vehicles per window in the replayed files, dropping late reports."""
    feed, output_path = feed_of_lines(spark, data_dir)
    return stream_speeding_job(
        spark,
        feed,
        f"{output_path}/speeders",
        check=CONTROLLED_ZONE,
        quarantine=f"{output_path}/quarantine",
        end_of_input=True,
    )


@query
def stream_segment_speed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both segment job outputs from the replayed files, dropping late reports."""
    feed, output_path = feed_of_lines(spark, data_dir)
    return stream_segment_job(
        spark,
        feed,
        f"{output_path}/averages",
        f"{output_path}/fastest",
        segment=MONITORED_SEGMENT,
        quarantine=f"{output_path}/quarantine",
        end_of_input=True,
    ).combined()


@query
def stream_replace_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment stream's outputs after one run and after a fresh run overwrites them."""
    scratch_dir = create_scratch_folder(spark, "stream")
    lines = report_lines(spark, data_dir)

    def run_segment_job(run_no: int, input_lines: DataFrame, segment: int) -> DataFrame:
        feed = Feed(
            write_line_deliveries(input_lines, f"{scratch_dir}/feed-{run_no}"),
            f"{scratch_dir}/checkpoint-{run_no}",
        )
        job = segment_job(segment, f"{scratch_dir}/averages", f"{scratch_dir}/fastest")
        results = SegmentResults(
            *run_on_feed(spark, job, feed, f"{scratch_dir}/quarantine", True)
        )
        return results.combined().select(lit(run_no).alias("run_no"), "*")

    first_run_output = materialize(
        run_segment_job(1, lines, MONITORED_SEGMENT + 1), "first-run"
    )
    return first_run_output.union(
        run_segment_job(2, lines.withColumn("delivery", lit(0)), MONITORED_SEGMENT)
    )
