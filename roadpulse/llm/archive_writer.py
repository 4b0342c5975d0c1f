"""Write web pages as WARC records in indexed ZIP archives, deduplicating payloads."""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.archive_reader import resolve_filesystem
from roadpulse.llm.batches import iter_slices
from roadpulse.llm.warc_records import Record, format_index_line, sha1_base32
from roadpulse.operators.joins import join_by_size
from roadpulse.storage.files import Folder
from roadpulse.storage.scratch import materialize

ARCHIVE_BYTES = 256 << 20

# WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_WARC_NAME = "data.warc.gz"
_RECORDS_PER_ARCHIVE = 200_000


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row and return `archive` and `n_records`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the smallest ID are written as responses and the
    rest as revisits that reference them. Rows with a null ID are always responses. A null URL is
    written as `about:blank`, and other columns are ignored. `captured_at` sets the record timestamp
    and defaults to the current time.

    Each task writes uniquely named archives of about `archive_bytes` and renames them on
    completion. Read only the archives listed in the result, because retried tasks may leave
    orphaned archives in the folder.
    """
    output_folder = Folder(pages_df.sparkSession, folder)
    output_folder.create()
    hashed_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "binary(nvl(nullif(string(url), ''), 'about:blank')) AS url",
        "binary(nvl(string(html), '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    joined_df = join_by_size(
        hashed_df, materialize(originals_df, "originals"), ["content"], "left"
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_fn = partial(
        _write_packages,
        folder=output_folder.uri,
        moment=captured_at_utc,
        limit=archive_bytes,
    )
    return materialize(
        joined_df.mapInArrow(write_fn, "archive STRING, n_records BIGINT"), "archives"
    )


def _write_packages(
    batches: Iterator[pa.RecordBatch], folder: str, moment: datetime, limit: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    records = (
        _build_page_record(warc_date, **page)
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_record in records:
        name = f"pages-{uuid.uuid4().hex}.wacz"
        with filesystem.open_output_stream(
            f"{root}/.{name}.draft", buffer_size=1 << 20
        ) as output:
            num_records = _write_package(
                output, chain([first_record], records), f"{moment:%Y%m%d%H%M%S}", limit
            )
        filesystem.move(f"{root}/.{name}.draft", f"{root}/{name}")
        yield pa.record_batch(
            {"archive": [f"{folder}/{name}"], "n_records": [num_records]}
        )


def _write_package(
    output: pa.NativeFile, records: Iterator[Record], timestamp: str, limit: int
) -> int:
    """Write records until the archive reaches its size or record limit, and return the count."""
    index_lines = []

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for record in records:
            compressor = zlib.compressobj(1, wbits=16 + zlib.MAX_WBITS)
            data = compressor.compress(record.to_bytes()) + compressor.flush()
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(data)}
            index_lines.append(
                format_index_line(
                    record.headers["WARC-Target-URI"], timestamp, **location
                )
            )
            offset += len(data)
            yield data
            if offset >= limit or len(index_lines) >= _RECORDS_PER_ARCHIVE:
                return

    with zipfile.ZipFile(output, "w", zipfile.ZIP_STORED) as zip_file:
        resources = [
            _write_member(zip_file, f"archive/{_WARC_NAME}", iter_compressed_records())
        ]
        index_data = "".join(sorted(index_lines)).encode()
        resources.append(_write_member(zip_file, "indexes/index.cdxj", [index_data]))
        manifest = {"profile": "data-package", "resources": resources}
        zip_file.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _write_member(
    zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    digest, size = hashlib.sha256(), 0
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_page_record(
    warc_date: str,
    content: bytes,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original: int | None,
) -> Record:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _derive_record_id(page_id, content),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["WARC-Page-ID"] = str(page_id)
    http_head = _HTTP_HEAD % len(payload)
    if page_id is None or original in (None, page_id):
        return Record(headers, http_head + payload)
    headers["WARC-Type"] = "revisit"
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _derive_record_id(original, content)
    return Record(headers, http_head)


def _derive_record_id(page_id: int | None, content_hash: bytes) -> str:
    """Derive a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_hash.hex()}').urn}>"
