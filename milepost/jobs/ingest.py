"""Ingest report lines into a typed table and report validation errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from milepost.catalog import query
from milepost.functions.fields import JOB_FIELDS, REPORT_COLUMNS
from milepost.functions.times import event_timestamp
from milepost.operators.decode import get_invalid_lines, get_valid_reports
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.storage import require_disjoint_paths
from milepost.sources.tables import report_lines


class BadLineError(ValueError):
    """Raised when a strict load encounters a line that cannot be parsed."""


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns and ``event_ts``, keeping all columns but ``line``."""
    return get_valid_reports(lines).withColumn("event_ts", event_timestamp())


def load_reports(
    lines: DataFrame, table_path: str, *, quarantine: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``table_path`` with the parsed lines and return it.

    Without ``quarantine``, any invalid line fails the load before the table is modified. With it,
    every line is written to either the table or the quarantine, which is also overwritten.
    """
    require_disjoint_paths(lines.sparkSession, table_path, quarantine)
    if quarantine is None:
        _raise_on_bad_lines(lines)
    else:
        store_bad_lines(lines, quarantine)
    return _overwrite_table(parse_reports(lines), table_path)


def store_bad_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Overwrite ``quarantine`` with each invalid line's full text and error, and return it."""
    return _overwrite_table(get_invalid_lines(lines), quarantine)


def validate_files(lines: DataFrame) -> DataFrame:
    """Return the strict-mode validation result and first invalid line for each file and job.

    Field-level errors are computed only for the few lines that fail validation.
    """
    line_counts = lines.groupBy("file_name").agg(count("*").alias("n_lines"))
    failure_flags = {job: col(f"stops_{job}_job") for job in JOB_FIELDS}
    invalid_lines = get_invalid_lines(lines).select(
        "file_name", "line_id", *failure_flags.values()
    )
    job_summaries = (
        struct(
            lit(job).alias("job"),
            F.sum("n_lines").alias("n_lines"),
            count_if(fails_job).alias("n_bad"),
            F.min(when(fails_job, col("line_id"))).alias("first_bad_line_id"),
        )
        for job, fails_job in failure_flags.items()
    )
    return (
        line_counts.unionByName(invalid_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(array(*job_summaries).alias("verdicts"))
        .select("file_name", inline("verdicts"))
        .withColumn("accepted", col("n_bad") == 0)
    )


def _raise_on_bad_lines(lines: DataFrame) -> None:
    invalid_row = (
        get_invalid_lines(lines).select(*lines.columns, "bad_field", "reason").first()
    )
    if invalid_row is not None:
        raise BadLineError(f"Bad report line: {invalid_row.asDict()}")


def _overwrite_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@query
def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw report lines into a typed table, quarantining invalid lines."""
    work_dir = create_scratch_folder(spark, "ingest")
    lines = report_lines(spark, data_dir)
    reports = load_reports(
        lines, f"{work_dir}/reports", quarantine=f"{work_dir}/quarantine"
    )
    return reports.select("line_id", *REPORT_COLUMNS, "event_ts")


@query
def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid report line with its first error and the jobs it would fail."""
    lines = report_lines(spark, data_dir).drop("delivery")
    return store_bad_lines(
        lines, f"{create_scratch_folder(spark, 'ingest')}/quarantine"
    )


@query
def strict_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which input files each job would accept in strict mode."""
    return validate_files(report_lines(spark, data_dir))
