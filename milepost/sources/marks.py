"""Detect files that start with a byte-order mark (BOM), which Spark's reader silently strips.

Tasks prefilter the files by reading their first bytes with PyArrow and excluding those without a
BOM. PyArrow may lack the file system, credentials or codec for a file, so all remaining candidates
are rechecked through Spark's own input streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from milepost.functions.fields import BYTE_ORDER_MARK
from milepost.sources.storage import FileHeadReader

# Number of files probed per task. Fewer files do not justify the overhead of a Spark job.
FILES_PER_TASK = 256

_MAX_CONCURRENT_PROBES = 32

# Extensions of codecs that Spark supports but PyArrow either lacks or decodes differently.
_OTHER_CODECS = (".deflate", ".gzip", ".lz4", ".lzo", ".snappy", ".zstd")

_BOM_BYTES = BYTE_ORDER_MARK.encode()


def find_files_with_bom(df: DataFrame) -> list[str]:
    """Return the input files that start with a BOM, in ``_metadata.file_path`` format."""
    reader, uris = FileHeadReader(df.sparkSession), df.inputFiles()
    if len(uris) > FILES_PER_TASK:
        uris = _find_bom_candidates(df.sparkSession, uris)
    with ThreadPoolExecutor(_MAX_CONCURRENT_PROBES) as pool:
        heads = pool.map(lambda uri: reader.read(uri, len(_BOM_BYTES)), uris)
        return [
            reader.scanned_name(uri)
            for uri, head in zip(uris, heads)
            if head == _BOM_BYTES
        ]


def _find_bom_candidates(spark: SparkSession, uris: list[str]) -> list[str]:
    df = spark.createDataFrame(pa.table({"uri": uris}))
    partitioned = df.repartition(ceil(len(uris) / FILES_PER_TASK))
    return [
        row.uri
        for row in partitioned.mapInArrow(_filter_bom_candidates, df.schema).collect()
    ]


def _filter_bom_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    resolve_uri = cache(FileSystem.from_uri)

    def may_have_bom(uri: str) -> bool:
        parent, _, name = uri.replace("s3a://", "s3://", 1).rpartition("/")
        try:
            fs, folder = resolve_uri(f"{parent}/")
            with fs.open_input_stream(
                f"{folder.rstrip('/')}/{unquote(name)}"
            ) as stream:
                return (
                    name.endswith(_OTHER_CODECS)
                    or stream.read(len(_BOM_BYTES)) == _BOM_BYTES
                )
        except (OSError, pa.ArrowException):
            return True

    for batch in batches:
        yield batch.filter([may_have_bom(uri) for uri in batch["uri"].to_pylist()])
