"""Encode and decode WARC 1.1 records as gzip members, and find record boundaries from any byte offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
VERSION_PREFIX = b"WARC/"
HEADER_TERMINATOR = b"\r\n\r\n"
# Maximum size of a DEFLATE stored (uncompressed) block.
MAX_STORED_BYTES = 65_535
READ_BYTES = 8 << 10


class WarcRecord(NamedTuple):
    """A decoded record with its byte range in the archive. Header names are lower-cased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with HTTP headers stripped if it is an HTTP message."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(HEADER_TERMINATOR)[2]
        return self.block


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a single gzip member, omitting headers whose value is ``None``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header_bytes, HEADER_TERMINATOR, block, HEADER_TERMINATOR]),
        level,
        GZIP_WINDOW,
    )


def read_records_in_range(
    source: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    """Yield the records that begin in the byte range ``[start, end)``, even if they extend past ``end``.

    Raises ``ValueError`` on corrupt data. The record following the last one yielded is also validated,
    because the boundary scan of its own range would silently skip it if it were corrupt.
    """
    boundaries = (
        pos
        for pos in _find_candidate_offsets(source, start, end)
        if _is_record_boundary(source, file_size, pos)
    )
    if (offset := next(boundaries, None) if start else 0) is None:
        return
    while offset < min(end, file_size):
        if (record := _decode_record(source, offset)) is None:
            raise ValueError(f"No valid record at byte {offset}.")
        yield record
        offset = record.end
    if not _is_record_boundary(source, file_size, offset):
        raise ValueError(f"A damaged record at or soon after byte {offset}.")


def _find_candidate_offsets(source: BinaryIO, start: int, end: int) -> Iterator[int]:
    for base in range(start, end, READ_BYTES):
        source.seek(base)
        window = source.read(min(READ_BYTES, end - base) + len(GZIP_MAGIC) - 1)
        pos = window.find(GZIP_MAGIC)
        while pos >= 0:
            yield base + pos
            pos = window.find(GZIP_MAGIC, pos + 1)


def _is_record_boundary(source: BinaryIO, file_size: int, offset: int) -> bool:
    """Check whether consecutive valid records run from ``offset`` to EOF or span more than ``MAX_STORED_BYTES``.

    One valid record is not enough: a payload may itself be an archive, which DEFLATE embeds verbatim in stored blocks.
    """
    lookahead_end = min(offset + MAX_STORED_BYTES + 1, file_size)
    while offset < lookahead_end:
        if (record := _decode_record(source, offset)) is None:
            return False
        offset = record.end
    return True


def _decode_record(source: BinaryIO, offset: int) -> WarcRecord | None:
    """Decode the record at ``offset``. Return ``None`` if its gzip data, checksum or WARC headers are invalid."""
    source.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        compressed = source.read(READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not VERSION_PREFIX.startswith(
            content[: len(VERSION_PREFIX)]
        ):
            return None
    header_bytes, _, rest = bytes(content).partition(HEADER_TERMINATOR)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not length.isdecimal() or rest[int(length) :] != HEADER_TERMINATOR:
        return None
    return WarcRecord(
        offset,
        source.tell() - len(decompressor.unused_data),
        headers,
        rest[: int(length)],
    )
