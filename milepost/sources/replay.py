"""Write a recording as per-delivery files so that file and streaming jobs can replay it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace


def write_line_deliveries(lines: DataFrame, folder: str) -> str:
    """Append lines to ``folder`` as text files partitioned by ``delivery``; return the folder.

    Lines are written with CRLF endings so that they round-trip exactly, even with a trailing
    carriage return. The one exception is an embedded line feed, which is written as a carriage
    return.
    """
    output = lines.select(
        "delivery", replace("line", lit("\n"), lit("\r")).alias("line")
    )
    output.write.mode("append").partitionBy("delivery").text(folder, lineSep="\r\n")
    return folder


def write_report_deliveries(reports: DataFrame, folder: str) -> str:
    """Append reports to ``folder`` as Parquet partitioned by ``delivery``; return the folder."""
    reports.write.mode("append").partitionBy("delivery").parquet(folder)
    return folder
