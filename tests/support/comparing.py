"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.recordings import SCHEMAS


def run_sql(statement: str, recording: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{recording}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, expected))


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and values match, with a 1e-9 tolerance for floats."""
    actual = _canonicalize(result.toArrow())
    expected = _canonicalize(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _canonicalize(table: pa.Table) -> pa.Table:
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
