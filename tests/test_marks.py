"""Tests for distributed detection of files that start with a byte-order mark (BOM)."""

from __future__ import annotations

import bz2
import gzip
import zlib
from unittest.mock import patch

from milepost.functions.fields import BYTE_ORDER_MARK
from milepost.sources import marks
from milepost.sources.storage import FileHeadReader
from milepost.sources.text import read_lines
from tests.support.comparing import assert_rows

# Synthetic line, deliberately corrupted with a leading BOM in half of the files.
LINE = "10,1,50,0,4,0,47"

COMPRESSORS_BY_SUFFIX = {
    " [1] 100% +.csv": bytes,
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".deflate": zlib.compress,
}


def test_rereads_only_files_with_bom_or_unknown_codec(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(marks, "FILES_PER_TASK", 3)
    input_dir = tmp_path / "north lane"
    input_dir.mkdir()
    (input_dir / "empty.csv").touch()
    for suffix, compress in COMPRESSORS_BY_SUFFIX.items():
        (input_dir / f"sound{suffix}").write_bytes(compress(LINE.encode()))
        (input_dir / f"marked{suffix}").write_bytes(
            compress((BYTE_ORDER_MARK + LINE).encode())
        )
    with patch.object(
        FileHeadReader, "read", autospec=True, side_effect=FileHeadReader.read
    ) as read_spy:
        lines_df = read_lines(spark.read, str(input_dir))
    assert_rows(
        lines_df.select("line"),
        [(LINE,), (BYTE_ORDER_MARK + LINE,)] * len(COMPRESSORS_BY_SUFFIX),
    )
    assert read_spy.call_count == len(COMPRESSORS_BY_SUFFIX) + 1


def test_files_unreadable_by_executors_remain_bom_candidates(spark, tmp_path):
    uris = ["elsewhere://host/a.csv", (tmp_path / "missing.csv").as_uri()]
    assert sorted(marks._find_bom_candidates(spark, uris)) == uris
