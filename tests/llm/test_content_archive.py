"""Round-trip and corruption detection tests for WARC files and the content-addressed archive."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starwright.llm import warc
from starwright.llm.content_archive import ContentArchive
from starwright.llm.queries import archive_round_trip
from tests.llm.corpus import row_multiset, pages, table, with_conflicting_columns


def make_warc_record(
    warc_type: str, http_headers: bytes, payload: bytes, extra_fields: str = ""
) -> tuple[bytes, bytes]:
    content_type = "application/http" if http_headers else "text/plain"
    fields = (
        f"warc-type:  {warc_type}\r\nContent-Type: {content_type}\r\n{extra_fields}"
    )
    warc_headers = (
        f"WARC/1.0\r\n{fields}content-length: {len(http_headers + payload)}\r\n\r\n"
    )
    return warc_headers.encode() + http_headers, payload


HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nX-Odd: \xff\r\n\r\n"
EDGE_CASE_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"
RECORDS = [
    make_warc_record("warcinfo", b"", b"software: test"),
    make_warc_record(
        "response", HTTP_HEADERS, EDGE_CASE_PAYLOAD, "WARC-Record-ID: <urn:first>\r\n"
    ),
    make_warc_record(
        "response", HTTP_HEADERS, EDGE_CASE_PAYLOAD, "WARC-Record-ID: <urn:second>\r\n"
    ),
    make_warc_record("resource", b"", EDGE_CASE_PAYLOAD),
    *[make_warc_record("request", b"GET / HTTP/1.1\r\n\r\n", b"")] * 2,
    make_warc_record(
        "response",
        HTTP_HEADERS,
        b"a long payload, line after line of it " * 60 + b"\n" * 30_000,
    ),
]


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    members = [gzip.compress(b"".join(record) + b"\r\n\r\n") for record in RECORDS]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(members[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(b"".join(members[2:]))
    records_df = with_conflicting_columns(
        warc.read_warc(spark, str(tmp_path / "in")), "address", "position"
    )
    archive = ContentArchive.store(
        records_df, str(tmp_path / "archive"), F.struct("file", "offset")
    )

    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 4
    assert row_multiset(archive.restore(), "headers", "payload") == Counter(RECORDS)
    assert row_multiset(
        archive.with_revisits(len(EDGE_CASE_PAYLOAD) + 1), "headers", "payload"
    ) == Counter(RECORDS)

    warc.write_warc(archive.with_revisits(), str(tmp_path / "out"))
    output_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in (tmp_path / "out").glob("*.warc.gz")
    )
    assert output_bytes.count(EDGE_CASE_PAYLOAD) == 2
    output_records = row_multiset(
        warc.read_warc(spark, str(tmp_path / "out")), "headers", "payload"
    )
    ((headers, payload),) = output_records - Counter(RECORDS)
    assert b"<urn:second>\r\nWARC-Type: revisit\r\n" in headers and payload == b""
    assert b"WARC-Refers-To: <urn:first>\r\n" in headers and headers.endswith(
        HTTP_HEADERS
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [make_warc_record("resource", b"", b"x" * (17 << 20)), *RECORDS]
    records_df = table(spark, records, headers="binary", payload="binary").coalesce(1)
    warc.write_warc(records_df, str(tmp_path / "out"))

    (remaining,), members = (
        map(Path.read_bytes, (tmp_path / "out").glob("*.warc.gz")),
        [],
    )
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert Counter(filter(None, members)) == Counter(
        b"".join(r) + b"\r\n\r\n" for r in records
    )
    output_df = warc.read_warc(spark, str(tmp_path / "out"))
    assert row_multiset(output_df, "headers", "payload") == Counter(records)


def test_corrupt_input_fails_the_job(spark, tmp_path):
    # All three inputs are intentionally corrupted.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS[1])[:-9]))
    with pytest.raises(Exception, match="no whole WARC record"):
        warc.read_warc(spark, str(tmp_path)).collect()

    bad_digest_record = make_warc_record(
        "response", HTTP_HEADERS, b"x", f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
    )
    records_df = table(spark, [bad_digest_record], headers="binary", payload="binary")
    with pytest.raises(Exception, match="declared digest"):
        ContentArchive.store(records_df, str(tmp_path / "lying"), F.lit(1))

    headers_df = table(
        spark, [(1, b"", b"key")], position="int64", headers="binary", address="binary"
    )
    headers_df.write.parquet(str(tmp_path / "rotten" / "headers"))
    headers_df.selectExpr("address", "X'00' as payload").write.parquet(
        str(tmp_path / "rotten" / "payloads")
    )
    with pytest.raises(Exception, match="lost or damaged"):
        ContentArchive(spark, str(tmp_path / "rotten")).restore().collect()


def collect_listing(spark, source_dir: Path, rows: list[tuple]) -> Counter:
    with_conflicting_columns(pages(spark, rows), "payload", "headers").write.parquet(
        str(source_dir / "pages.parquet")
    )
    listing_df = archive_round_trip(spark, str(source_dir))
    return row_multiset(listing_df, *listing_df.columns)


def test_lowest_page_id_is_response_and_duplicates_are_revisits(spark, tmp_path):
    large_html = "é" * 400_000
    cases = [
        ((5, "http://a/", "same"), 2),
        ((2, None, "same"), None),
        ((2, None, "same"), None),
        ((None, "http://a/", "same"), 2),
        ((3, "http://a/\r\nWARC-Type: revisit\r\n\r\n", None), None),
        ((4, "", ""), 3),
        ((-1, "http://é/", large_html), None),
        ((6, "http://a/", large_html), -1),
    ]
    expected = Counter()
    for (page_id, _, html), original_id in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_type = "response" if original_id is None else "revisit"
        expected[page_id, len(payload), digest, warc_type, original_id] += 1
    assert collect_listing(spark, tmp_path, [page for page, _ in cases]) == expected


def test_handles_empty_input(spark, tmp_path):
    assert not collect_listing(spark, tmp_path, [])
