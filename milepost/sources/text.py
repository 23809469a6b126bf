"""Read text report files and write headerless CSV."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, left, length, lit, make_valid_utf8, when

from milepost.functions.fields import BYTE_ORDER_MARK
from milepost.sources.marks import find_files_with_bom

LINES_SCHEMA = "delivery int, file_name string, line string"


def read_lines(reader: DataFrameReader, path: str | list[str]) -> DataFrame:
    """Read text lines from files, folders or globs.

    Returns ``file_name``, ``line`` and ``delivery``, the file's ``delivery=<n>`` partition value,
    if any. Lines end in LF or CRLF. Any other carriage return is preserved, as is a byte-order
    mark (BOM), even at the start of a file.
    """
    raw_df = reader.option("lineSep", "\n").text(path)
    text = col("value")
    delivery = col("delivery") if "delivery" in raw_df.columns else lit(None)
    columns = (
        delivery.cast("int").alias("delivery"),
        col("_metadata.file_path").alias("file_name"),
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )
    if not (bom_files := find_files_with_bom(raw_df)):
        return raw_df.select(*columns)
    is_bom_file = col("_metadata.file_path").isin(bom_files)
    stripped = raw_df.filter(is_bom_file).select(*columns, "_metadata.file_block_start")
    restored = stripped.withColumn("line", make_valid_utf8("line")).mapInArrow(
        _restore_bom, LINES_SCHEMA
    )
    return raw_df.filter(~is_bom_file).select(*columns).union(restored)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as headerless CSV and return the output read back.

    Every task writes its own file, so the output size is not limited by a single machine.
    """
    df.write.mode("overwrite").csv(path)
    return df.sparkSession.read.schema(df.schema).csv(path)


def _restore_bom(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prepend the BOM to the first line of each file's first block."""
    blocks = [None]
    for batch in batches:
        data = batch.to_pydict()
        blocks = [blocks[-1], *zip(data["file_name"], data["file_block_start"])]
        for index, (previous_block, block) in enumerate(pairwise(blocks)):
            if block != previous_block and block[1] == 0:
                data["line"][index] = BYTE_ORDER_MARK + data["line"][index]
        yield batch.select(["delivery", "file_name"]).append_column(
            "line", pa.array(data["line"])
        )
