"""Tests for WARC archives of synthetic pages: round trip, layout, determinism and commit."""

from __future__ import annotations

import gzip
import random
from base64 import b32encode
from hashlib import sha1, sha256
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.errors import PythonException

from milepost.llm.queries import archived_pages
from milepost.llm.warc.manifest import read_manifest
from milepost.llm.warc.reading import read_archive, resolve_revisits
from milepost.llm.warc.writing import ArchiveLayout, write_archive
from milepost.sources.storage import Location
from tests.llm.support import generate_prose, table, with_clashing_columns
from tests.support.comparing import assert_rows
from tests.support.failures import Crash, crashing

PAGES_SCHEMA = "page_id bigint, url string, html string"
SMALL_LAYOUT = ArchiveLayout(file_bytes=8000, shard_bytes=50_000)
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def generate_pages():
    """Generate pages where a third share one URL and another third share one payload."""
    rng = random.Random(0)
    urls = [f"http://example.org/{rng.random() if n % 3 else 0.5}" for n in range(300)]
    return [
        (n, url, "<p>Same</p>" if n % 3 == 1 else generate_prose(rng, 9))
        for n, url in enumerate(urls)
    ]


def reference_summary(pages):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    for page_id, payload in payloads.items():
        response_id = response_ids[payload]
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


def read_warc_bytes(folder):
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with blank 100%"
    write_archive(
        table(spark, generate_pages(), PAGES_SCHEMA), str(folder), SMALL_LAYOUT
    )
    return folder


def test_archive_sorts_pages_and_deduplicates_payloads(spark, archive):
    pages = generate_pages()
    records = read_archive(spark, str(archive))
    ordered = records.orderBy("file", "offset").collect()
    assert [(r.url, r.page_id) for r in ordered] == sorted(
        (url, n) for n, url, _ in pages
    )
    assert all(r.payload in (None, pages[r.page_id][2].encode()) for r in ordered)
    assert_rows(
        resolve_revisits(records).select(*SUMMARY_COLUMNS),
        list(reference_summary(pages)),
    )


def test_files_roll_by_compressed_size_and_match_the_manifest(spark, archive):
    files = read_warc_bytes(archive)
    entries = [
        (name, len(data), sha256(data).hexdigest()) for name, data in files.items()
    ]
    assert_rows(
        read_manifest(spark, str(archive)).select("file", "bytes", "sha256"), entries
    )
    shards = [(name.split("-")[1], size) for name, size, _ in entries]
    assert (
        len(dict(shards)) > 2
        and max(size for _, size in shards) <= SMALL_LAYOUT.file_bytes
    )
    rolled_sizes = [
        size
        for (shard, size), (next_shard, _) in pairwise(shards)
        if shard == next_shard
    ]
    assert min(rolled_sizes) > SMALL_LAYOUT.file_bytes - 1000 and not list(
        archive.glob(".part-*")
    )


def test_record_can_be_read_by_its_offset_with_plain_gzip(spark, archive):
    record = read_archive(spark, str(archive)).where("page_id = 298").first()
    member = read_warc_bytes(archive)[record.file][record.offset :][: record.length]
    header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        b"\r\n\r\n<p>Same</p>\r\n\r\n"
    )


def test_rerun_after_crash_is_byte_identical_regardless_of_partitioning(
    spark, archive, tmp_path
):
    pages = table(spark, reversed(generate_pages()), PAGES_SCHEMA).repartition(7)
    with crashing(Location, "write_once", before_call=1), pytest.raises(Crash):
        write_archive(pages, str(tmp_path), SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    write_archive(pages, str(tmp_path), SMALL_LAYOUT)
    assert read_warc_bytes(tmp_path) == read_warc_bytes(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path), SMALL_LAYOUT)


def test_handles_edge_case_pages(spark, tmp_path):
    large = generate_prose(random.Random(1), 20_000)
    adversarial = "é\r\n\r\nWARC/1.1\r\n\0"
    pages = [(1, None, None), (2, "a b\r\nX: y", ""), (None, "", ""), (3, "u", large)]
    pages = with_clashing_columns(
        table(spark, [*pages, *[(4, "ü", adversarial)] * 2], PAGES_SCHEMA)
    )
    write_archive(pages, str(tmp_path), SMALL_LAYOUT)
    records = resolve_revisits(read_archive(spark, str(tmp_path)))
    expected = [
        (1, "about:blank", 0, 2),
        (2, "a%20b%0D%0AX:%20y", 0, None),
        (None, "", 0, 2),
    ]
    expected += [(3, "u", len(large), None), (4, "ü", 17, None), (4, "ü", 17, 4)]
    assert_rows(
        records.select("page_id", "url", "payload_bytes", "refers_to"), expected
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        [(n, "u", html) for n, html in enumerate(["a", "a", "bb", "bb"])],
        PAGES_SCHEMA,
    )
    write_archive(pages, str(tmp_path), ArchiveLayout(min_revisit_bytes=2))
    revisits = read_archive(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert_rows(revisits.select("page_id"), [(2,)])


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert_rows(write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path)), [])
    assert_rows(resolve_revisits(read_archive(spark, str(tmp_path))), [])


def test_truncated_file_raises_on_read(spark, tmp_path):
    write_archive(table(spark, generate_pages()[:5], PAGES_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-20])  # Deliberately truncate the file.
    with pytest.raises(PythonException, match="cut off"):
        read_archive(spark, str(tmp_path)).count()


def test_corrupt_or_swapped_file_raises_with_file_name(spark, tmp_path):
    for html in "aa", "bcdefghijklmnopqrstuvwxyz":
        write_archive(
            table(spark, [(1, "u", html)], PAGES_SCHEMA), str(tmp_path / html)
        )
    file, other = sorted(tmp_path.glob("*/*.warc.gz"))
    # Deliberately corrupted contents, keyed by the expected error message.
    corrupted = {
        "garbled": file.read_bytes()[:-8] + bytes(8),
        "checksum": other.read_bytes(),
    }
    for expected_error, content in corrupted.items():
        file.write_bytes(content)
        with pytest.raises(PythonException, match=f"{file.name}: .*{expected_error}"):
            read_archive(spark, str(file.parent)).count()


def test_corpus_pages_round_trip(spark, corpus):
    pages = pd.read_parquet(f"{corpus}/pages.parquet").itertuples(index=False)
    assert_rows(archived_pages(spark, corpus), list(reference_summary(pages)))
