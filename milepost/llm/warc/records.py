"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from typing import NamedTuple

# The only non-standard header.
PAGE_ID_HEADER = "Milepost-Page-ID"

# Approximate size of a record's headers, and therefore of an entire revisit record.
HEADER_BYTES = 512

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Record(NamedTuple):
    """A parsed record, with the file offset and length of its gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP message body."""
        return self.block.partition(_BLANK_LINE)[2]


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode and gzip a record deterministically, adding its length and block digest headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    raw_headers = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(raw_headers.encode() + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Stream a file's records, one in memory at a time, validating lengths and block digests."""
    offset, buffer, chunks = 0, b"", iter(chunks)
    while buffer := buffer or next(chunks, b""):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or next(chunks, b"")):
                raise CorruptArchiveError(f"the record at byte {offset} is cut off")
            try:
                parts.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at byte {offset} is garbled"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield Record(offset, length, *_parse_record(b"".join(parts), offset))
        offset += length


def _parse_record(record: bytes, offset: int) -> tuple[dict[str, str], bytes]:
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = rest[: int(headers["Content-Length"])]
    if rest[len(block) :] != _BLANK_LINE or headers[
        "WARC-Block-Digest"
    ] != compute_digest(block):
        raise CorruptArchiveError(
            f"the record at byte {offset} does not match its headers"
        )
    return headers, block
