"""Test queries against their reference SQL on typical, edge-case and empty input."""

from __future__ import annotations

import numpy as np
import pytest

from milepost.catalog import named_queries, get_reference_sql
from tests.support.comparing import assert_same_table, run_sql

QUERIES = named_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
ESTIMATED_QUERY_NAMES = [name for name in QUERIES if name not in EXACT_QUERY_NAMES]


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
@pytest.mark.parametrize("kind", ["awkward", "empty", "ordinary"])
def test_query_matches_reference_sql(spark, request, kind, name):
    recording = request.getfixturevalue(f"{kind}_recording")
    query = QUERIES[name]
    assert_same_table(
        query(spark, recording), run_sql(get_reference_sql(query), recording)
    )


@pytest.mark.parametrize("name", ESTIMATED_QUERY_NAMES)
def test_estimate_is_finite_on_edge_case_input(spark, awkward_recording, name):
    result = QUERIES[name](spark, awkward_recording)
    arrow_table = result.toArrow()
    for column, dtype in result.dtypes:
        assert dtype != "double" or np.isfinite(arrow_table[column]).all()


@pytest.mark.parametrize("name", ESTIMATED_QUERY_NAMES)
def test_estimate_returns_no_rows_on_empty_input(spark, empty_recording, name):
    assert QUERIES[name](spark, empty_recording).collect() == []
