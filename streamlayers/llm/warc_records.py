"""Encode WARC records (ISO 28500) as gzip members and read them by byte range."""

import base64
import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 8192
# Maximum size of a stored (uncompressed) DEFLATE block, after which a new block header is required.
STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """An archive contains bytes that are not a complete, gzip-compressed WARC record."""


class Record(NamedTuple):
    """A WARC record whose gzip member spans ``offset`` to ``end``. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def http_head_and_payload(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP header, if any, and its payload, without decoding."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        http_head, _, payload = self.block.partition(BLANK_LINE)
        return http_head, payload


def labelled_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


def _read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Decode the gzip member at ``offset``. Return None on a bad checksum, headers or length."""
    file.seek(offset)
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = bytearray()
    while not decompressor.eof:
        try:
            content += decompressor.decompress(compressed := file.read(READ_BYTES))
        except zlib.error:
            return None
        if not compressed or not VERSION_PREFIX.startswith(
            content[: len(VERSION_PREFIX)]
        ):
            return None
    raw_headers, _, body = bytes(content).partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if "warc-type" not in headers or not length.isdecimal():
        return None
    if len(body) < int(length) or body[int(length) :].strip(b"\r\n"):
        return None
    return Record(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )


def _is_record_boundary(file: BinaryIO, offset: int, file_size: int) -> bool:
    """Return whether ``offset`` is a top-level record boundary.

    A payload may be a nested archive whose gzip members appear verbatim in stored DEFLATE blocks.
    Only top-level records can be contiguous for longer than one such block.
    """
    lookahead_end = min(offset + STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        if (record := _read_record_at(file, offset)) is None:
            return False
        offset = record.end
    return True


def _find_first_record_offset(
    file: BinaryIO, start: int, end: int, file_size: int
) -> int | None:
    """Scan a range for the gzip magic bytes and return the first record boundary, if any."""
    for position in range(start, end, READ_BYTES):
        file.seek(position)
        chunk = file.read(min(READ_BYTES, end - position) + len(GZIP_MAGIC) - 1)
        for match in re.finditer(GZIP_MAGIC, chunk):
            if _is_record_boundary(file, position + match.start(), file_size):
                return position + match.start()
    return None


def records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield the records that start in ``[start, end)``, reading the last one in full.

    To avoid silently skipping corrupt data, also verify that reading stops at an offset that the
    next range will accept as a record boundary.
    """
    offset = _find_first_record_offset(file, start, end, file_size) if start else 0
    if offset is None:
        return
    while offset < end and (record := _read_record_at(file, offset)):
        yield record
        offset = record.end
    if not _is_record_boundary(file, offset, file_size):
        raise CorruptArchiveError(f"no whole record at or shortly after byte {offset}")
