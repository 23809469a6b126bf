"""Recover quarantined lines that contain valid values in a non-standard format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    regexp_replace,
    transform,
    translate,
    when,
)

from milepost.catalog import query
from milepost.functions.fields import BYTE_ORDER_MARK, REPORT_COLUMNS, split_line
from milepost.jobs.ingest import parse_reports
from milepost.operators.decode import get_invalid_lines
from milepost.sources.tables import report_lines

# Code points of the full-width, Arabic-Indic and Persian zeros; digits 1-9 follow consecutively.
_UNICODE_ZERO_CODE_POINTS = (0xFF10, 0x0660, 0x06F0)

# Matches an integer with optional whitespace, quotes or a zero fractional part.
_LENIENT_INTEGER_PATTERN = r'\A\s*("?)([+-]?[0-9]+)(?:\.0*)?\1\s*\z'


def recover_reports(quarantined: DataFrame) -> DataFrame:
    """Repair unambiguous formatting errors and parse the lines into typed reports.

    Handles byte-order marks, semicolon delimiters, whitespace, quotes, zero fractional parts and
    non-ASCII digits. Lines with missing, truncated, fractional or overflowing values are dropped.
    """
    return parse_reports(quarantined.withColumn("line", _repair_line(col("line"))))


def _repair_line(line: Column) -> Column:
    unicode_digits = "".join(
        chr(zero + digit) for zero in _UNICODE_ZERO_CODE_POINTS for digit in range(10)
    )
    cleaned = translate(
        line,
        unicode_digits + BYTE_ORDER_MARK,
        "0123456789" * len(_UNICODE_ZERO_CODE_POINTS),
    )
    # Only replace semicolons if the line has no commas, which could be decimal separators.
    csv_line = when(cleaned.contains(","), cleaned).otherwise(
        translate(cleaned, ";", ",")
    )
    fields = split_line(csv_line)
    stripped = transform(
        fields, lambda field: regexp_replace(field, _LENIENT_INTEGER_PATTERN, "$2")
    )
    return array_join(stripped, ",")


@query
def repair_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover reports from invalid lines that can be repaired unambiguously."""
    recovered = recover_reports(get_invalid_lines(report_lines(spark, data_dir)))
    return recovered.select("line_id", *REPORT_COLUMNS)
