"""Parse and serialize WARC records and CDXJ index lines."""

import base64
import hashlib
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from roadpulse.llm.zip_directory import ArchiveError

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_HOST_AND_REST = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)([^#]*)")


@dataclass(frozen=True)
class Record:
    """A WARC record's headers and content block. Header names are lowercased on read."""

    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.headers, "Content-Length": len(self.block)}
        header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), self.block)

    def payload(self) -> bytes:
        """Return the HTTP body with chunked encoding removed, or the whole block if not HTTP."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        http_headers, body = [*_BLANK_LINE.split(self.block, maxsplit=1), b""][:2]
        return _decode_chunked_body(body) if _CHUNKED.search(http_headers) else body


def read_records(stream: io.BufferedReader) -> Iterator[Record]:
    """Yield records from an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a record begins with {line[:20]!r}")
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise ArchiveError("a record has no length or is cut off")
        yield Record(headers, block)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line. The key reverses the host (SURT form) so that lines sort by site."""
    key = url.lower()
    if parts := _HOST_AND_REST.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def read_index(stream: io.BufferedReader) -> Iterator[tuple[str | None, str, int, int]]:
    """Yield (URL, filename, offset, length) for each CDXJ entry, skipping other lines."""
    for line in stream:
        json_block = line.split(b" ", 2)[-1]
        if json_block.startswith(b"{") and not line.startswith(b"!"):
            entry = json.loads(json_block)
            if {"filename", "offset", "length"} <= entry.keys():
                offset = int(entry["offset"])
                length = int(entry["length"])
                yield entry.get("url"), entry["filename"], offset, length


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip():
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be decoded.

    Some crawlers keep the Transfer-Encoding header but store the body already decoded.
    """
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    return body
