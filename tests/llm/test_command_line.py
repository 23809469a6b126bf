"""Tests for running corpus queries from the command line."""

from __future__ import annotations

import pandas as pd
import pytest

from milepost.llm.__main__ import main


@pytest.mark.usefixtures("spark")
def test_writes_query_result(corpus, tmp_path):
    main(["document_licenses", "--input", corpus, "--output", str(tmp_path / "out")])
    documents = pd.read_parquet(f"{corpus}/documents.parquet")
    assert sorted(pd.read_parquet(tmp_path / "out").doc_id) == sorted(documents.doc_id)


def test_rejects_helper_function_as_query_name():
    with pytest.raises(SystemExit, match="2"):
        main(["scan_licenses", "--input", "a", "--output", "b"])
