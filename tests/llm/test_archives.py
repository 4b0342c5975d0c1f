"""Tests for web archive reading and writing. Test pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import json
import zipfile
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from roadpulse.llm import archive_reader
from roadpulse.llm.archive_reader import list_archives, read_archives, resolve_revisits
from roadpulse.llm.archive_writer import write_archives
from roadpulse.llm.queries import archived_pages, read_table
from roadpulse.llm.zip_directory import ArchiveError, open_range, read_members
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_listing(pages, min_revisit_bytes=0):
    first_id_by_payload, listing = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        listing.append((page_id, len(payload), digest, *type_and_ref))
    return listing


def build_warc_record(record_type, block, extra_headers=b""):
    header = b"WARC/1.0\r\nWARC-Type: %b\r\n%bcontent-length: %d\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
    )
    return header + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, either_size, min_revisit_bytes):
    bodies = [
        None,
        "",
        "é😀",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "PK\x05\x06\x00",
    ]
    bodies += [
        "tiny",
        "<p>the same</p>",
        "<p>the same</p>",
        generate_text(Random(1), 30_000),
    ]
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: x", "https://example.org/é"]
    pages = [(20 - n, urls[n % 4], bodies[n % 9]) for n in range(27)]
    pages += pages[:1] + pages[-1:]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, PAGES_SCHEMA).repartition(3), "content", "payload"
    )
    output_dir = str(tmp_path / "web archives")
    archives = write_archives(
        pages_df, output_dir, None, min_revisit_bytes, archive_bytes=2000
    )
    assert (
        sum(count for _, count in collect_sorted_rows(archives))
        == len(pages)
        > archives.count()
        > 3
    )

    records = read_archives(list_archives(spark, output_dir), range_bytes=20_000)
    assert collect_sorted_rows(
        resolve_revisits(records), *LISTING_COLUMNS
    ) == expected_listing(pages, min_revisit_bytes)
    payloads = {payload for (payload,) in collect_sorted_rows(records, "payload")}
    assert payloads == {(body or "").encode() for body in bodies}


def test_packages_open_with_standard_tools_and_support_index_lookup(spark, tmp_path):
    pages = [(n, f"https://www.example.org/{n}", f"page {n}") for n in range(12)]
    archives = write_archives(
        create_df(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    [path] = tmp_path.iterdir()
    with zipfile.ZipFile(path) as package:
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 12
        )
        assert package.read("indexes/index.cdxj").startswith(b"org,example)/0 ")
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
    matching_entries = archive_reader.read_indexes(archives).filter("url LIKE '%/7'")
    assert collect_sorted_rows(
        archive_reader.read_ranges(matching_entries), "payload"
    ) == [(b"page 7",)]


def test_reads_all_records_from_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    content_type = b"Content-Type: application/http;\r\n msgtype=response\r\n"
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    unindexed = build_warc_record(b"warcinfo", b"info")
    indexed = build_warc_record(b"response", chunked_response, content_type)
    entry = {
        "filename": "plain.warc",
        "offset": str(len(unindexed)),
        "length": len(indexed),
    }
    with zipfile.ZipFile(tmp_path / "crawl.zip", "w") as package:
        package.comment = b"PK\x05\x06 and enough further text to look like a record"
        package.writestr(
            "archive/plain.warc",
            unindexed + indexed + build_warc_record(b"metadata", b"tail"),
        )
        package.writestr(
            "archive/é.warc",
            build_warc_record(b"resource", b"z" * 99),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr(
            "more.warc.gz", gzip.compress(build_warc_record(b"resource", b"gz")) * 2
        )
        package.writestr("empty.warc", b"")
        package.writestr("notes.txt", b"not a record")
        index = gzip.compress(f"!meta 0 {{}}\nkey 2020 {json.dumps(entry)}\n".encode())
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
    assert b"PK\x06\x06" in (tmp_path / "crawl.zip").read_bytes()
    records = read_archives(list_archives(spark, str(tmp_path)), range_bytes=60)
    payloads = [payload for (payload,) in collect_sorted_rows(records, "payload")]
    assert payloads == [b"abc", b"gz", b"gz", b"info", b"tail", b"z" * 99]


def test_reads_zip_member_at_offset_above_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as output:
        output.seek(5 << 30)
        with zipfile.ZipFile(output, "w") as package:
            package.writestr("far.warc", b"far away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        [member] = read_members(file, (".warc",))
        assert member.offset > 5 << 30
        assert open_range(file, member.offset, member.length).read() == b"far away"


def test_corrupt_archive_raises_error_with_path(spark, tmp_path):
    with pytest.raises(ArchiveError, match="no central directory"):
        list(read_members(pa.BufferReader(b"PK\x05\x06"), (".warc",)))
    with zipfile.ZipFile(tmp_path / "cut.wacz", "w") as package:
        package.writestr(
            "data.warc", build_warc_record(b"resource", b"0123456789")[:-8]
        )
    with pytest.raises(
        PySparkException, match=r"cut\.wacz: a record has no length or is cut off"
    ):
        read_archives(list_archives(spark, str(tmp_path))).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = write_archives(create_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_archives(archives)).count() == 0
    assert not list(tmp_path.iterdir())


def test_sample_pages_round_trip(spark, sample_dir):
    rows = collect_sorted_by_id(read_table(spark, sample_dir, "pages"), "page_id")
    expected = expected_listing([tuple(row.values()) for row in rows])
    assert (
        collect_sorted_rows(archived_pages(spark, sample_dir), *LISTING_COLUMNS)
        == expected
    )
