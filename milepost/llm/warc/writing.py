"""Write pages to sorted, sharded WARC archives.

The same pages and settings produce byte-identical files regardless of input partitioning. Records
are globally sorted by URL and page ID. Payloads are deduplicated: each is stored once in a response
record, and other pages with the same payload get revisit records.

Tasks are idempotent: each file is written to a temporary path and then renamed to include its
content hash, so a retry only rewrites the same files. The manifest is written last and commits the
archive; readers see only the files it lists.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.batches import split_batches
from milepost.llm.ranges import compute_range_boundaries, with_range_id
from milepost.llm.warc.manifest import (
    MANIFEST_SCHEMA,
    commit_manifest,
    is_committed,
    read_manifest,
    get_executor_uri,
)
from milepost.llm.warc.records import (
    HEADER_BYTES,
    PAGE_ID_HEADER,
    compress_record,
    compute_digest,
)
from milepost.sources.scratch import materialize
from milepost.sources.storage import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for splitting an archive into shards and files.

    Each task writes a shard of about ``shard_bytes`` uncompressed, rolling over to a new file
    before the compressed size would exceed ``file_bytes``. Payloads under ``min_revisit_bytes`` are
    not deduplicated. Pages have no capture timestamp, so all records use the same ``date``.
    """

    file_bytes: int = 16 << 20
    shard_bytes: int = 64 << 20
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame, archive_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among pages with identical payloads, the one with the highest ID becomes the response; ties go
    to the URL that sorts last, then to one of the duplicate rows. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and a null ID sorts first and is omitted from the
    headers. A record over the file size limit is written to its own file. Other columns are
    ignored, and empty input produces an empty manifest. Raises ``FileExistsError`` if the directory
    already contains a committed archive.
    """
    spark = pages.sparkSession
    if is_committed(spark, archive_dir):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    Location(spark, archive_dir).make_folder()
    uri = get_executor_uri(spark, archive_dir)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches)
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_files(
                _build_page_records(shard_rows, layout), uri, shard, layout
            )
            yield pa.RecordBatch.from_pylist(list(entries), MANIFEST_SCHEMA)

    shards = _shard_and_sort_pages(pages, layout)
    commit_manifest(
        shards.mapInArrow(write_shards, from_arrow_schema(MANIFEST_SCHEMA)), archive_dir
    )
    return read_manifest(spark, archive_dir)


def _shard_and_sort_pages(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Range-partition pages into shards and sort within each shard.

    Each page with a duplicate payload is preceded by a reference row identifying its response.
    These rows are computed from digests and unioned with the pages, so payloads are shuffled only
    once.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        coalesce("url", lit("about:blank")).alias("url"),
        col("page_id").cast("bigint"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    sort_keys = ["url", "page_id", "content"]
    index = materialize(
        pages.select(*sort_keys, length("payload").alias("size")), "pages"
    )
    responses = (
        index.where(col("size") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(struct("page_id", "url")).alias("response"), F.count("*").alias("n"))
        .where("n > 1")
    )
    response_refs = index.join(materialize(responses, "responses"), "content").select(
        *sort_keys, "response"
    )
    boundaries = compute_range_boundaries(
        index, sort_keys, col("size") + HEADER_BYTES, layout.shard_bytes
    )
    rows = pages.unionByName(
        materialize(response_refs, "notes"), allowMissingColumns=True
    )
    return (
        with_range_id(rows, sort_keys, boundaries, "shard")
        .repartitionById(boundaries.num_rows + 1, "shard")
        .sortWithinPartitions("shard", *sort_keys, col("response").isNull())
    )


def _build_page_records(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and compressed record for each page."""
    for _, page_rows in groupby(rows, itemgetter("url", "page_id", "content")):
        response, occurrences = None, count()
        for row in page_rows:
            if row["response"]:
                response = row["response"]
            else:
                yield row["url"], _build_page_record(
                    row, next(occurrences), response or row, layout.date
                )


def _build_page_record(page: dict, occurrence: int, response: dict, date: str) -> bytes:
    """Build a response record for the canonical page's first occurrence, otherwise a revisit."""
    payload = page["payload"]
    content_hash = page["content"].hex()
    record_id = _record_id(page["url"], page["page_id"], content_hash, occurrence)
    response_id = _record_id(response["url"], response["page_id"], content_hash, 0)
    headers = {
        "WARC-Type": "response" if response_id == record_id else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = str(page["page_id"])
    if response_id == record_id:
        return compress_record(headers, _HTTP_HEAD % len(payload) + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": response_id,
        "WARC-Refers-To-Target-URI": _escape_header_url(response["url"]),
        "WARC-Refers-To-Date": date,
    }
    return compress_record(headers, _HTTP_HEAD % len(payload))


def _write_files(
    records: Iterator[tuple[str, bytes]], uri: str, shard: int, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest entries."""
    fs, archive_dir = FileSystem.from_uri(uri)
    url, record = next(records, (None, None))
    for file_index in count():
        if record is None:
            return
        stem = f"part-{shard:06d}-{file_index:05d}"
        temp_path = f"{archive_dir}/.{stem}-{uuid4().hex}.draft"
        warcinfo = _build_warcinfo_record(stem, record, layout)
        entry = {"bytes": len(warcinfo), "n_pages": 0, "first_url": url}
        checksum = sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            max_bytes = max(layout.file_bytes, len(warcinfo) + len(record))
            while record and entry["bytes"] + len(record) <= max_bytes:
                stream.write(record)
                checksum.update(record)
                entry["bytes"] += len(record)
                entry["n_pages"] += 1
                entry["last_url"] = url
                url, record = next(records, (None, None))
        file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{archive_dir}/{file_name}")
        yield {**entry, "file": file_name, "sha256": checksum.hexdigest()}


def _build_warcinfo_record(
    stem: str, first_record: bytes, layout: ArchiveLayout
) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(stem, compute_digest(first_record)),
        "WARC-Date": layout.date,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        headers, b"software: milepost\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _escape_header_url(url: str) -> str:
    """Percent-encode spaces and control characters, which could terminate the header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
