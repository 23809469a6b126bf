"""Export typed reports as text for replay or downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.catalog import query
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.predicates import present
from milepost.functions.times import hour_start
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import position_reports


def export_reports(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV report files partitioned by ``hour_start``.

    The format cannot represent nulls, so incomplete reports are dropped. Each file is sorted by
    time. Sorting within partitions avoids a shuffle and lets multiple tasks write a high-volume
    hour. Returns ``hour_start`` and ``line`` as read back from the files.
    """
    (
        reports.filter(present(*REPORT_COLUMNS))
        .select(hour_start(), *REPORT_COLUMNS)
        .sortWithinPartitions("hour_start", "time_s")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("hour_start")
        .csv(path)
    )
    exported = reports.sparkSession.read.text(path)
    hour = col("hour_start") if "hour_start" in exported.columns else lit(None)
    return exported.select(
        hour.cast("bigint").alias("hour_start"), col("value").alias("line")
    )


@query
def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export complete reports to hourly CSV partitions in the file jobs' input format."""
    output_path = f"{create_scratch_folder(spark, 'export')}/reports"
    return export_reports(position_reports(spark, data_dir), output_path)
