"""Encode and parse WARC records. Headers are parsed eagerly, and content blocks are read on demand."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

Headers = dict[str, str]

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with the "sl" extra field, where archivers store a member's compressed and uncompressed lengths.
# Layout: magic, method and flags; mtime and OS; extra field length and subfield header; the two lengths.
_SIZED_HEADER = "<4s6s6sII"
_SIZED_START = b"\x1f\x8b\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_HEADER_STEP_BYTES = 512
_BUFFER_BYTES = 2**18
_MEMBER_START = b"\x1f\x8b\x08"
# A deflate stored block holds at most 64 KB, so a longer run of valid members can't be an archive nested in a payload.
_VALIDATION_BYTES = 2**17
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_LINE_BREAK = re.compile("[\r\n]")


def encode_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Serialize a record, adding ``Content-Length``. If ``level`` is set, return a gzip member with a length field."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    if _LINE_BREAK.search("".join(lines)):
        raise ValueError(f"a WARC header can't hold a line break: {dict(headers)}")
    record = b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])
    if level is None:
        return record
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    lengths = _SIZED_HEADER_BYTES + len(body), len(record)
    return (
        struct.pack(_SIZED_HEADER, _SIZED_START, bytes(6), _SIZED_FIELD, *lengths)
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a block reader valid until the iterator advances.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members with a length field. Other gzip
    files must be decompressed to find the next record, but the block is neither retained nor parsed.
    """
    while prefix := file.read(_SIZED_HEADER_BYTES):
        start = file.seek(-len(prefix), io.SEEK_CUR)
        magic, _, extra_field, length, _ = struct.unpack(
            _SIZED_HEADER, prefix.ljust(_SIZED_HEADER_BYTES)
        )
        if (magic, extra_field) != (
            _SIZED_START,
            _SIZED_FIELD,
        ) or length <= _SIZED_HEADER_BYTES:
            yield from _iter_records(
                gzip.GzipFile(fileobj=file, mode="rb")
                if prefix.startswith(_GZIP_MAGIC)
                else file
            )
            return
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_STEP_BYTES)
        if headers := _read_headers(member):
            yield headers, partial(_read_checked_block, member, headers)
        _skip_to(file, start + length)


def scan_range(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Run ``scan_records`` on a byte range. Ranges that partition the file yield each record exactly once.

    Both boundaries advance to the next gzip member that starts a record. A non-splittable file (uncompressed, or
    compressed as a single member) is therefore read entirely by its first range.
    """
    size = file.seek(0, io.SEEK_END)
    aligned_start = _next_record(_open_range(file, 0, size), start, end) if start else 0
    if aligned_start < end:
        aligned_end = (
            _next_record(_open_range(file, 0, size), end, size) if end < size else size
        )
        yield from scan_records(_open_range(file, aligned_start, aligned_end))


def split_block(headers: Headers, block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP start line and headers (None for non-HTTP blocks) and its raw payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    http_headers, *payload = _END_OF_HEADERS.split(block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(payload)


def _open_range(file: BinaryIO, start: int, end: int) -> io.BufferedReader:
    return io.BufferedReader(_FileRangeReader(file, start, end), _BUFFER_BYTES)


def _next_record(file: io.BufferedReader, start: int, end: int) -> int:
    """Return the offset of the first gzip member in the range that starts a record, or ``end`` if there is none."""
    if file.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return end
    for offset in range(start, end, _BUFFER_BYTES):
        file.seek(offset)
        data = file.read(min(_BUFFER_BYTES, end - offset) + len(_MEMBER_START) - 1)
        for match in re.finditer(_MEMBER_START, data):
            if _starts_record(file, offset + match.start()):
                return offset + match.start()
    return end


def _starts_record(file: io.BufferedReader, position: int) -> bool:
    """Check that a record starts at ``position``, with valid gzip members for ``_VALIDATION_BYTES`` or until EOF."""
    try:
        file.seek(position)
        if (
            io.BufferedReader(_GzipMemberReader(file), _HEADER_STEP_BYTES).read(5)
            != b"WARC/"
        ):
            return False
        file.seek(position)
        while file.tell() < position + _VALIDATION_BYTES and file.peek(1):
            _GzipMemberReader(file).skip()
    except (EOFError, zlib.error):
        return False
    return True


def _iter_records(stream: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while headers := _read_headers(stream):
        end = stream.tell() + int(headers["content-length"])
        yield headers, partial(_read_block, stream, headers)
        _skip_to(stream, end)


def _read_block(stream: BinaryIO, headers: Headers) -> bytes:
    block = stream.read(length := int(headers["content-length"]))
    if len(block) < length:
        raise EOFError("the archive ends inside a record")
    return block


def _read_checked_block(member: BinaryIO, headers: Headers) -> bytes:
    """Read a block, then consume the rest of the gzip member to verify its checksum."""
    block = _read_block(member, headers)
    member.read()
    return block


def _skip_to(stream: BinaryIO, position: int) -> None:
    """Seek to ``position``, reading the preceding byte to detect a truncated archive."""
    if stream.tell() != position:
        stream.seek(position - 1)
        if not stream.read(1):
            raise EOFError("the archive ends inside a record")


def _read_headers(stream: BinaryIO) -> Headers | None:
    lines = iter(stream.readline, b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    headers, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return headers


class _FileRangeReader(io.RawIOBase):
    """A seekable, file-like view of a byte range within a file."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self._file = file
        self._start = start
        self._size = end - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        self._file.seek(self._start + self._position)
        bytes_read = self._file.readinto(buffer[: self._size - self._position])
        self._position += bytes_read
        return bytes_read


class _GzipMemberReader(io.RawIOBase):
    """A reader that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file, self._position = file, 0
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def skip(self) -> None:
        """Verify the rest of the member and position the file just after it."""
        while self.read(io.DEFAULT_BUFFER_SIZE):
            pass
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if not compressed:
                raise EOFError("the archive ends inside a record")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
