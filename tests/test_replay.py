"""Test that recorded lines round-trip through replay files, one row per line."""

from __future__ import annotations

from milepost.functions.fields import BYTE_ORDER_MARK
from milepost.sources.replay import write_line_deliveries
from milepost.sources.tables import REPORT_LINES_SCHEMA
from milepost.sources.text import read_lines
from tests.support.comparing import assert_rows
from tests.support.recordings import frame


def replay_lines(spark, lines, output_dir):
    lines_df = frame(
        spark,
        [(n, 0, "a.csv", line) for n, line in enumerate(lines)],
        REPORT_LINES_SCHEMA,
    )
    return read_lines(
        spark.read, write_line_deliveries(lines_df, str(output_dir))
    ).select("line")


def test_preserves_boms_and_carriage_returns_on_any_line(spark, tmp_path):
    # Synthetic, intentionally malformed lines.
    lines = [f"{BYTE_ORDER_MARK}{n}" for n in range(9)] + [
        BYTE_ORDER_MARK,
        "",
        "\r",
        "1\r2\r",
    ]
    assert_rows(replay_lines(spark, lines, tmp_path), [(line,) for line in lines])


def test_embedded_newline_does_not_split_line(spark, tmp_path):
    assert_rows(replay_lines(spark, ["1\n2"], tmp_path), [("1\r2",)])
