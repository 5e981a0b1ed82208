"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes


def encode_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting None headers and compressing unless ``gzip_level`` is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _block_length(headers: Mapping[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None


class Split:
    """A buffered byte range of an archive. Bytes beyond the buffer are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self.stop = min(stop, self._size)
        self._bytes = self._fetch(start, self.stop - start + _READ_BYTES)
        self._is_gzip = self._fetch(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield start and end offsets of each complete candidate record starting in this split."""
        magic = _GZIP_MAGIC if self._is_gzip else _PLAIN_MAGIC
        limit = self.stop - self._start + len(magic) - 1
        match_pos = self._bytes.find(magic, 0, limit)
        while match_pos >= 0:
            offset = self._start + match_pos
            parsed = (
                self._inflate(offset, keep=False)
                if self._is_gzip
                else self._frame(offset)
            )
            if parsed is not None:
                yield offset, parsed[-1]
            match_pos = self._bytes.find(magic, match_pos + 1, limit)

    def record_at(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at ``offset`` and its end offset, or None if invalid or truncated."""
        if not self._is_gzip:
            if (frame := self._frame(offset)) is None:
                return None
            headers, block_start, end = frame
            return (
                Record(
                    headers,
                    self._read(block_start, end - len(BLANK_LINE) - block_start),
                ),
                end,
            )
        if (member := self._inflate(offset, keep=True)) is None:
            return None
        raw_header, _, rest = member[0].partition(BLANK_LINE)
        headers = _parse_header(raw_header)
        length = _block_length(headers)
        if length is None or rest[length:] != BLANK_LINE:
            return None
        return Record(headers, rest[:length]), member[1]

    def _fetch(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        return self._file.read_at(length, offset) if length > 0 else b""

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self._start
        if buffer_offset + length <= len(self._bytes):
            return self._bytes[buffer_offset : buffer_offset + length]
        return self._fetch(offset, length)

    def _frame(self, offset: int) -> tuple[dict[str, str], int, int] | None:
        """Return an uncompressed record's headers, block offset and end, or None if invalid."""
        read_size = _READ_BYTES
        buffer = self._read(offset, read_size)
        if not buffer.startswith(_PLAIN_MAGIC):
            return None
        while BLANK_LINE not in buffer and len(buffer) == read_size:
            read_size *= 2
            buffer = self._read(offset, read_size)
        raw_header = buffer.partition(BLANK_LINE)[0]
        headers = _parse_header(raw_header)
        block_start = offset + len(raw_header) + len(BLANK_LINE)
        length = _block_length(headers)
        if (
            length is None
            or self._read(block_start + length, len(BLANK_LINE)) != BLANK_LINE
        ):
            return None
        return headers, block_start, block_start + length + len(BLANK_LINE)

    def _inflate(self, offset: int, keep: bool) -> tuple[bytes, int] | None:
        """Decompress a gzip member and return its content and end offset.

        Only a prefix of the content is retained unless ``keep`` is set. Returns None if the member
        is corrupt, truncated or does not start with the WARC magic bytes.
        """
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset, _READ_BYTES)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if keep or len(content) < len(_PLAIN_MAGIC):
                content += decompressed
            if not compressed or not _PLAIN_MAGIC.startswith(
                content[: len(_PLAIN_MAGIC)]
            ):
                return None
            offset += len(compressed) - len(decompressor.unused_data)
        return (bytes(content), offset) if content.startswith(_PLAIN_MAGIC) else None
