"""Read a committed archive, streaming each file in a single task."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.batches import SLICE_BYTES
from milepost.llm.warc.manifest import read_manifest, get_executor_uri
from milepost.llm.warc.records import (
    HEADER_BYTES,
    PAGE_ID_HEADER,
    CorruptArchiveError,
    Record,
    compute_digest,
    read_records,
)
from milepost.sources.scratch import materialize

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_CHUNK_BYTES = 16 << 10


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's response and revisit records, with the file and offset of each.

    ``payload`` is null for revisits. A digest mismatch, or a file that does not match its manifest
    entry, fails the job with an error that names the file.
    """
    uri = get_executor_uri(spark, archive_dir)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            try:
                yield from _read_file(uri, entry)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{entry['file']}: {error}") from error

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = read_manifest(spark, archive_dir).repartition(n_partitions)
    return entries.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses, and replace ``payload`` with its size, ``payload_bytes``.

    A revisit gets its size from the referenced response, and ``refers_to`` is that response's page
    ID.
    """
    metadata = records.withColumn(
        "payload_bytes", length("payload").cast("bigint")
    ).drop("payload")
    metadata = materialize(metadata, "records")
    responses = metadata.where("record_type = 'response'")
    targets = responses.select("record_id", "page_id", "payload_bytes")
    targets = targets.toDF("refers_to_record", "refers_to", "payload_bytes")
    revisits = metadata.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(targets, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _read_file(uri: str, entry: dict) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes, n_pages = [], 0, 0
    for record in read_records(_read_verified_chunks(uri, entry)):
        if record.headers["WARC-Type"] != "warcinfo":
            rows.append({**_record_to_row(record), "file": entry["file"]})
            buffered_bytes += len(record.block) + HEADER_BYTES
            n_pages += 1
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if n_pages != entry["n_pages"]:
        raise CorruptArchiveError(f"it has {n_pages} of {entry['n_pages']} pages")
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_verified_chunks(uri: str, entry: dict) -> Iterator[bytes]:
    fs, archive_dir = FileSystem.from_uri(uri)
    checksum, bytes_read = sha256(), 0
    with fs.open_input_stream(
        f"{archive_dir}/{entry['file']}", None, 1 << 20
    ) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            checksum.update(chunk)
            bytes_read += len(chunk)
            yield chunk
    if bytes_read < entry["bytes"]:
        raise CorruptArchiveError(
            f"it is cut off after {bytes_read} of {entry['bytes']} bytes"
        )
    if checksum.hexdigest() != entry["sha256"]:
        raise CorruptArchiveError("its checksum is not the one in the manifest")


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    payload = record.payload if headers["WARC-Type"] == "response" else None
    if (
        payload is not None
        and compute_digest(payload) != headers["WARC-Payload-Digest"]
    ):
        raise CorruptArchiveError(
            f"the payload at byte {record.offset} does not match its digest"
        )
    return {
        "page_id": int(headers[PAGE_ID_HEADER]) if PAGE_ID_HEADER in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2],
        "payload": payload,
        "offset": record.offset,
        "length": record.length,
    }
