"""Parse report lines into typed columns, in batch or streaming mode.

Spark's CSV reader is too permissive for this: it accepts quotes, skips blank lines and turns
missing fields into nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from milepost.functions.fields import (
    ALL_FIELDS,
    JOB_FIELDS,
    Field,
    field_error,
    parse_field,
    has_integers,
    has_short_integers,
    split_line,
)
from milepost.functions.predicates import present


def decode_lines(
    lines: DataFrame, fields: Sequence[Field] = ALL_FIELDS, *, strict: bool = False
) -> DataFrame:
    """Add a typed column per field and a ``valid`` flag that is true if all pass validation.

    With ``strict``, an invalid line fails the job instead, even if a later filter would drop it.
    """
    field_cols = [field.column for field in fields]
    parsed = lines.withColumn(
        "parts", when(has_integers(fields), split_line())
    ).withColumns({field.column: parse_field("parts", field) for field in fields})
    record = struct(*field_cols, present(*field_cols).alias("valid"))
    if strict:
        error_message = concat(
            lit("Bad report line: "), to_json(struct(*lines.columns))
        )
        record = when(present(*field_cols), record).otherwise(
            raise_error(error_message)
        )
    return parsed.select(*lines.columns, _expand_struct_once(record))


def get_valid_reports(
    lines: DataFrame, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Return the lines whose ``fields`` are all valid, with typed columns replacing the text."""
    return decode_lines(lines, fields).filter("valid").drop("line", "valid")


def get_invalid_lines(
    lines: DataFrame, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Return the lines rejected by :func:`get_valid_reports`.

    The result includes the error columns from :func:`with_validation_errors`.
    """
    candidates = lines.filter(~has_short_integers(fields))
    rejected = (
        decode_lines(candidates, fields).filter(~col("valid")).select(*lines.columns)
    )
    return with_validation_errors(rejected, fields)


def with_validation_errors(
    lines: DataFrame, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Add ``bad_field`` and ``reason`` for the first invalid field in ``fields``.

    Also adds a ``stops_<job>_job`` flag per file job, indicating whether that job would fail on
    the line in strict mode.
    """
    error_cols = {field: f"_{field.label}_fault" for field in ALL_FIELDS}
    validated = lines.withColumn("parts", split_line()).withColumns(
        {name: field_error("parts", field) for field, name in error_cols.items()}
    )

    def first_error(selected_fields: Sequence[Field]) -> Column:
        return coalesce(*(error_cols[field] for field in selected_fields))

    invalid_labels = (when(present(error_cols[field]), field.label) for field in fields)
    return validated.select(
        *lines.columns,
        coalesce(*invalid_labels).alias("bad_field"),
        first_error(fields).alias("reason"),
        *(
            first_error(required_fields).isNotNull().alias(f"stops_{job}_job")
            for job, required_fields in JOB_FIELDS.items()
        ),
    )


def _expand_struct_once(record: Column) -> Column:
    """Expand a struct into columns using a generator, which blocks predicate pushdown.

    With a plain projection, each pushed-down filter would parse the line again and could drop an
    invalid line before the strict check runs.
    """
    return inline(array(record))
