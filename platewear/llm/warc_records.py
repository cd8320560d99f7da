"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BUFFER_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record with its compressed offset and length. Header names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers and body."""
    head, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member that can be appended to an archive and read by offset."""
    record = (
        message(_VERSION, {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the current position. Truncated or corrupt ones raise ``ValueError``."""
    offset = stream.tell()
    buffer = stream.read(_READ_BUFFER_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while buffer and not decompressor.eof:
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise ValueError(f"The record at byte {offset} is damaged") from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BUFFER_BYTES)
        headers, body = parse_message(b"".join(chunks))
        block = body[: -len(_BLANK_LINE)]
        if not decompressor.eof or headers.get("content-length") != str(len(block)):
            raise ValueError(f"The record at byte {offset} is cut short")
        yield Record(offset, length, headers, block)
        offset += length
