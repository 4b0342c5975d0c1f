"""Read WARC records directly from ZIP archives, such as WACZ files.

A planning pass reads only each archive's central directory and index, and splits its WARC members
into byte ranges at record boundaries. The ranges are then distributed across the cluster and read
by offset. Executors open the archives with PyArrow, so any filesystem it supports can be used.
"""

import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.llm import warc_records
from roadpulse.llm.zip_directory import ArchiveError, Member, open_range, read_members
from roadpulse.operators.joins import sort_merge_join
from roadpulse.storage.scratch import materialize

RANGE_BYTES = 8 << 20

_RANGE_SCHEMA = (
    "archive STRING, member STRING, offset BIGINT, length BIGINT, deflated BOOLEAN"
)
_RECORD_SCHEMA = (
    "archive STRING, member STRING, record_id STRING, record_type STRING, url STRING, "
    "headers MAP<STRING, STRING>, payload BINARY, payload_bytes BIGINT, payload_digest STRING"
)
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_BATCH_ROWS, _BATCH_BYTES = 2000, 8 << 20


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `.wacz` and `.zip` paths under `folder` in an `archive` column."""
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("archive"))


def read_archives(archives_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all records, indexed or not, from the paths in the `archive` column.

    Returns one row per record with `archive`, `member`, `record_id`, `record_type`, `url`,
    `headers` (keyed by lowercase name), the `payload` stored in the record itself, `payload_bytes`
    and `payload_digest` (base32 SHA-1). Unindexed or ZIP-compressed members are each streamed by a
    single task. Null paths, duplicate paths and other columns are ignored. A corrupt archive fails
    the job with its path in the error message.
    """
    plan_ranges = partial(_plan_byte_ranges, range_bytes=range_bytes)
    ranges_df = materialize(
        _flat_map_archives(
            _repartition_archives(archives_df), plan_ranges, _RANGE_SCHEMA
        ),
        "ranges",
    )
    total_bytes = ranges_df.selectExpr("nvl(sum(length), 1)").first()[0]
    return read_ranges(ranges_df.repartition(ceil(total_bytes / range_bytes)))


def read_indexes(archives_df: DataFrame) -> DataFrame:
    """Return the `url` and byte range of each indexed record that supports random access.

    Filter the result and pass it to `read_ranges` to fetch individual pages.
    """
    return _flat_map_archives(
        _repartition_archives(archives_df),
        _read_index_rows,
        f"{_RANGE_SCHEMA}, url STRING",
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read the records in the given byte ranges, with the same schema as `read_archives`."""
    projected_df = ranges_df.select(*StructType.fromDDL(_RANGE_SCHEMA).names)
    return _flat_map_archives(projected_df, _read_range, _RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the `page_id`, full payload size and digest, and type of each response and revisit.

    A revisit inherits the size and digest of the response it references, and `refers_to` holds
    that response's page ID. All three are null if the response is missing from the input.
    """
    captures_df = records_df.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(headers['warc-page-id'] AS BIGINT) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "if(record_type = 'revisit', headers['warc-refers-to'], NULL) AS original_id",
        "url",
    )
    captures_df = materialize(captures_df, "captures")
    responses_df, revisits_df = (
        captures_df.where(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    originals_df = responses_df.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias("original")
    )
    resolved_df = sort_merge_join(
        revisits_df, originals_df, ["original_id"], "left"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
    )
    response_pages_df = responses_df.drop("record_id", "original_id")
    return resolved_df.unionByName(response_pages_df, allowMissingColumns=True)


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path, with or without a URI scheme, to a PyArrow `(filesystem, path)`."""
    if path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _repartition_archives(archives_df: DataFrame) -> DataFrame:
    """Repartition distinct paths across all cores; by size alone, Spark would use a single task."""
    num_partitions = archives_df.sparkSession.sparkContext.defaultParallelism
    return (
        archives_df.select("archive")
        .dropna()
        .repartition(num_partitions, "archive")
        .distinct()
    )


def _flat_map_archives(
    df: DataFrame, read_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `read_fn` over `df`, passing each row's open `archive` file and its columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = resolve_filesystem(row["archive"])
            with filesystem.open_input_file(path) as file:
                try:
                    yield from read_fn(file, **row)
                except (ValueError, OSError, zlib.error) as error:
                    raise ArchiveError(f"{row['archive']}: {error}") from error

    return df.mapInArrow(
        lambda batches: _to_record_batches(read_partition(batches), arrow_schema),
        schema,
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def _plan_byte_ranges(
    file: pa.NativeFile, archive: str, range_bytes: int
) -> Iterator[tuple]:
    """Split each member at the first indexed record in each block of `range_bytes` bytes."""
    members = list(read_members(file, _WARC_SUFFIXES))
    split_offsets = {member: {0: 0} for member in members}
    for member, offset, _, _ in _iter_index_entries(file, members):
        block = offset // range_bytes
        split_offsets[member][block] = min(
            offset, split_offsets[member].get(block, offset)
        )
    for member, starts in split_offsets.items():
        for start, end in pairwise(sorted({*starts.values(), member.length})):
            yield archive, member.name, member.offset + start, end - start, member.deflated


def _read_index_rows(file: pa.NativeFile, archive: str) -> Iterator[tuple]:
    members = list(read_members(file, _WARC_SUFFIXES))
    for member, offset, length, url in _iter_index_entries(file, members):
        yield archive, member.name, member.offset + offset, length, False, url


def _iter_index_entries(
    file: pa.NativeFile, members: list[Member]
) -> Iterator[tuple[Member, int, int, str | None]]:
    """Yield index entries whose filename matches exactly one member, unless it is deflated."""
    members_by_name: dict[str, Member | None] = {}
    for member in members:
        name = posixpath.basename(member.name)
        members_by_name[name] = (
            None if name in members_by_name or member.deflated else member
        )
    for index in read_members(file, _INDEX_SUFFIXES):
        lines = open_range(file, index.offset, index.length, index.deflated)
        for url, name, offset, length in warc_records.read_index(lines):
            if member := members_by_name.get(posixpath.basename(name)):
                if not 0 <= offset <= offset + length <= member.length:
                    raise ArchiveError(f"{index.name} points outside {member.name}")
                yield member, offset, length, url


def _read_range(
    file: pa.NativeFile,
    archive: str,
    member: str,
    offset: int,
    length: int,
    deflated: bool,
) -> Iterator[tuple]:
    for record in warc_records.read_records(open_range(file, offset, length, deflated)):
        header_values = map(
            record.headers.get, ("warc-record-id", "warc-type", "warc-target-uri")
        )
        payload = record.payload()
        digest = warc_records.sha1_base32(payload)
        yield archive, member, *header_values, record.headers, payload, len(
            payload
        ), digest
