"""List and read ZIP or ZIP64 members using byte-range reads, without extracting the archive."""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or not in the expected format."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) != self.size or not data.startswith(self.signature):
            raise ArchiveError(
                f"the ZIP record {self.signature!r} is missing or cut off"
            )
        return struct.unpack_from(self.fields, data, len(self.signature))


# Signatures and fixed-size fields of the ZIP records. Unused fields are skipped with `x`.
_EOCD = _RecordLayout(b"PK\x05\x06", "<8xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_STORED, _DEFLATED = 0, 8
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A ZIP member whose data occupies `length` bytes at `offset` in the archive."""

    name: str
    offset: int
    length: int
    deflated: bool


def read_members(file: pa.NativeFile, suffixes: tuple[str, ...]) -> Iterator[Member]:
    """Yield members matching `suffixes`, using the central directory and local file headers."""
    directory = open_range(file, *_find_directory(file))
    while entry := directory.read(_DIRECTORY_ENTRY.size):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(entry)
        )
        raw_name, extra, _comment = (directory.read(length) for length in lengths)
        name = raw_name.decode("utf-8" if flags & _UTF8_FLAG else "cp437", "replace")
        if not name.endswith(suffixes):
            continue
        if flags & _ENCRYPTED_FLAG or method not in (_STORED, _DEFLATED):
            raise ArchiveError(
                f"{name} is encrypted or compressed by an unknown method"
            )
        _, compressed_size, header_offset = _apply_zip64_extra(
            extra, file_size, compressed_size, header_offset
        )
        header = file.read_at(_LOCAL_HEADER.size, header_offset)
        data_offset = header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))
        yield Member(name, data_offset, compressed_size, method == _DEFLATED)


def open_range(
    file: pa.NativeFile, offset: int, length: int, deflated: bool = False
) -> io.BufferedReader:
    """Open a byte range as a stream, decompressing DEFLATE and gzip data as needed."""
    if not 0 <= offset <= offset + length <= file.size():
        raise ArchiveError("a range lies outside the file")
    raw = file.get_stream(offset, length)
    stream = io.BufferedReader(_Inflater(raw) if deflated else raw, _READ_BYTES)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        return io.BufferedReader(
            pa.CompressedInputStream(pa.PythonFile(stream, "r"), "gzip")
        )
    return stream


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the offset and length of the central directory."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the EOCD signature. The real record's comment ends at EOF.
    eocd_pos = max(len(tail) - _EOCD.size + len(_EOCD.signature), 0)
    while (eocd_pos := tail.rfind(_EOCD.signature, 0, eocd_pos)) >= 0:
        length, offset, comment_length = _EOCD.unpack(
            tail[eocd_pos : eocd_pos + _EOCD.size]
        )
        if eocd_pos + _EOCD.size + comment_length == len(tail):
            break
    else:
        raise ArchiveError("the file has no central directory")
    locator = tail[max(eocd_pos - _ZIP64_LOCATOR.size, 0) : eocd_pos]
    if locator.startswith(_ZIP64_LOCATOR.signature):
        [zip64_eocd_offset] = _ZIP64_LOCATOR.unpack(locator)
        length, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset)
        )
    return offset, length


def _apply_zip64_extra(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    overflow_count = values.count(_IN_ZIP64_EXTRA)
    while overflow_count and len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == _ZIP64_EXTRA and len(field) >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", field))
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
    return list(values)


class _Inflater(io.RawIOBase):
    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._source.read(_READ_BYTES)
            data = self._state.decompress(compressed, len(buffer))
            if not (data or compressed or self._state.eof):
                raise ArchiveError("a compressed member is cut off")
        buffer[: len(data)] = data
        return len(data)
