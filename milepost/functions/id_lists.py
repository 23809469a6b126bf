"""Format lists of vehicle IDs as strings, e.g. ``[ 9 - 10 ]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit

# Prefix, delimiter and suffix of a formatted ID list.
OPENING, SEPARATOR, CLOSING = "[ ", " - ", " ]"


def join_ids(ids: Column) -> Column:
    """Join an array of IDs or pre-joined ID chunks into a string without brackets."""
    return array_join(ids.cast("array<string>"), SEPARATOR)


def render_ids(ids: Column) -> Column:
    """Format an array of IDs or pre-joined ID chunks as a bracketed list."""
    return concat(lit(OPENING), join_ids(ids), lit(CLOSING))
