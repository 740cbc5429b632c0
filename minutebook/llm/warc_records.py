"""Parsing and serializing WARC records (ISO 28500), uncompressed or as one gzip member each."""

import re
import zlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 8192
_HEADER_PATTERN = re.compile(
    rb"WARC/1\.\d\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)*+)"
)
_FIELD_PATTERN = re.compile(r"^([\w-]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)

Read = Callable[[int, int], bytes]
"""A random-access archive reader: ``read(offset, count)`` returns up to ``count`` bytes."""


class Record(NamedTuple):
    """A parsed record: header ``fields`` by lowercase name, content block and next record offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP headers."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def serialize_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize one WARC record, optionally compressed as a gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compress else record


def read_record_at(read: Read, offset: int, is_compressed: bool) -> Record | None:
    """Parse the record at ``offset``, or return ``None`` if it is invalid or incomplete."""
    if not is_compressed:
        return _read_uncompressed_record_at(read, offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    end = offset
    while not decompressor.eof:
        if not (data := read(end, max(_READ_CHUNK_BYTES, end - offset))):
            return None
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error:
            return None
        end += len(data)
    decompressed = b"".join(chunks)
    record = _read_uncompressed_record_at(
        lambda start, size: decompressed[start : start + size], 0
    )
    if record is None or record.successor != len(decompressed):
        return None
    return record._replace(successor=end - len(decompressor.unused_data))


def _read_uncompressed_record_at(read: Read, offset: int) -> Record | None:
    header = _read_header_at(read, offset)
    if header is None:
        return None
    raw_fields = _FIELD_PATTERN.findall(header[1].decode(errors="replace"))
    fields = {name.lower(): " ".join(value.split()) for name, value in raw_fields}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    start = offset + header.end() + len(b"\r\n")
    end = start + int(length)
    if read(end, len(BLANK_LINE)) != BLANK_LINE:
        return None
    return Record(fields, read(start, int(length)), end + len(BLANK_LINE))


def _read_header_at(read: Read, offset: int) -> re.Match | None:
    """Match a version line and header fields terminated by a blank line, or return ``None``."""
    size = _READ_CHUNK_BYTES
    while header := _HEADER_PATTERN.match(data := read(offset, size)):
        if data.startswith(b"\r\n", header.end()):
            return header
        if len(data) < size or data.find(b"\n", header.end()) >= 0:
            break
        size *= 4
    return None
