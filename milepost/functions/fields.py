"""Parse the report text format: comma-separated integers, with no quoting and no header."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, get, split, when


class Field(NamedTuple):
    """A report field's position and label in the text format, and its column name and SQL type."""

    position: int
    label: str
    column: str
    sql_type: str


# The fields of a report line, in order. Extra trailing fields are ignored.
TIME = Field(0, "time", "time_s", "bigint")
VID = Field(1, "vid", "vid", "int")
SPEED = Field(2, "speed", "speed", "int")
XWAY = Field(3, "xway", "xway", "int")
LANE = Field(4, "lane", "lane", "int")
DIR = Field(5, "dir", "dir", "int")
SEG = Field(6, "seg", "seg", "int")
ALL_FIELDS = (TIME, VID, SPEED, XWAY, LANE, DIR, SEG)
REPORT_COLUMNS = tuple(field.column for field in ALL_FIELDS)

# Required fields per file job. A job ignores errors in fields it does not read.
JOB_FIELDS = {
    "exit": (TIME, XWAY, LANE),
    "speeding": (TIME, VID, SPEED, XWAY, DIR, SEG),
    "segment": (TIME, VID, SPEED, XWAY, SEG),
}

BYTE_ORDER_MARK = "\ufeff"

_INTEGER_PATTERN = "[+-]?[0-9]++"
_SHORT_INTEGER_PATTERN = "[+-]?[0-9]{1,9}+"
_ANY_FIELD_PATTERN = "[^,]*+"


def split_line(line: str | Column = "line") -> Column:
    """Split a line into an array of fields, keeping any trailing text as a single element."""
    return split(line, ",", len(ALL_FIELDS) + 1)


def has_integers(fields: Sequence[Field], line: str = "line") -> Column:
    """Check with a single regex that each field is an optional sign followed by ASCII digits.

    A cast alone is not strict enough because it accepts surrounding whitespace.
    """
    return _fields_match(line, fields, _INTEGER_PATTERN)


def has_short_integers(fields: Sequence[Field], line: str = "line") -> Column:
    """Check that each field is an integer of at most nine digits, which cannot overflow."""
    return _fields_match(line, fields, _SHORT_INTEGER_PATTERN)


def parse_field(parts: str | Column, field: Field) -> Column:
    """Cast a field of a split line that passed :func:`has_integers`; return null on overflow."""
    return get(parts, field.position).try_cast(field.sql_type)


def field_error(parts: str | Column, field: Field) -> Column:
    """Return a field's error code: ``missing``, ``not_integer``, ``overflow``, or null if valid."""
    raw_value = get(parts, field.position)
    return (
        when(raw_value.isNull() | (raw_value == ""), "missing")
        .when(~raw_value.rlike(rf"\A{_INTEGER_PATTERN}\z"), "not_integer")
        .when(parse_field(parts, field).isNull(), "overflow")
    )


def _fields_match(line: str, fields: Sequence[Field], pattern: str) -> Column:
    required = {field.position for field in fields}
    patterns = [
        pattern if i in required else _ANY_FIELD_PATTERN
        for i in range(max(required) + 1)
    ]
    return col(line).rlike(rf"\A{','.join(patterns)}(?:,|\z)")
