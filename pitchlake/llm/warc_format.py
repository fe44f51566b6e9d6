"""Encode and parse individual WARC (ISO 28500) records. Reads plain records and gzip members."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa

# Magic bytes that start a record. Payloads may contain them too, so a match is only a candidate.
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = 10
BLANK_LINE = b"\r\n\r\n"

_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*")
_INITIAL_READ_BYTES = 2048


class Record(NamedTuple):
    """A parsed record: header fields by lower-case name, content block and next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    """Return a deterministic record ID, so that task retries and revisits use the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record without its trailing blank line. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block


def read_record(
    file: pa.NativeFile, offset: int, with_block: bool = True
) -> Record | None:
    """Return the uncompressed record at ``offset``, or None if no complete record starts there."""
    read_size = _INITIAL_READ_BYTES
    while True:
        buffer = file.read_at(read_size, offset)
        header = _HEADER_PATTERN.match(buffer)
        if header is None:
            return None
        if buffer.startswith(b"\r\n", header.end()):
            break
        if len(buffer) < read_size or buffer.find(b"\n", header.end()) >= 0:
            return None
        read_size *= 4

    fields = _parse_fields(header.group())
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    start = offset + header.end() + 2
    length = int(fields["content-length"])
    next_offset = start + length + len(BLANK_LINE)
    if (
        next_offset > file.size()
        or file.read_at(len(BLANK_LINE), start + length) != BLANK_LINE
    ):
        return None
    return Record(
        fields, file.read_at(length, start) if with_block else b"", next_offset
    )


def read_gzip_record(
    file: pa.NativeFile, offset: int, with_block: bool = True
) -> Record | None:
    """Read the gzip member at ``offset``. Return None unless it contains exactly one record."""
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    position = offset
    while not decompressor.eof:
        compressed = file.read_at(8 * _INITIAL_READ_BYTES, position)
        position += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or len(content) >= MAGIC_BYTES and not MAGIC.match(content):
            return None
    record = read_record(pa.BufferReader(content), 0, with_block)
    if record is None or record.successor != len(content):
        return None
    return record._replace(successor=position - len(decompressor.unused_data))


def extract_payload(record: Record) -> bytes:
    """Return the block with any HTTP header removed. Transfer encodings are not decoded."""
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        return record.block.partition(BLANK_LINE)[2]
    return record.block


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    field_parts = (line.partition(":") for line in unfolded.split("\r\n")[1:-1])
    return {name.lower(): value.strip(" \t") for name, _, value in field_parts}
