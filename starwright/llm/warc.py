"""Build, read and write WARC 1.1 records and files.

A record is a row with two binary columns. `headers` holds the raw bytes before the payload: the
WARC header and, for an HTTP message, the HTTP header. `payload` holds the rest of the record block.
"""

import gzip
import re
import string
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tasks
from starwright.llm.words import as_bytes
from starwright.runtime import files

PAGE_ID_HEADER = "Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_CRLF, _BLANK_LINE = "\r\n", "\r\n\r\n"
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Used to translate the output of Spark's `conv` to the RFC 4648 base32 alphabet.
_RADIX32_DIGITS = (string.digits + string.ascii_uppercase)[:32]
_BASE32_ALPHABET = string.ascii_uppercase + "234567"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.binary(),
        "payload": pa.binary(),
    }
)
_HEADER_RE = re.compile(rb"[\r\n]*+(WARC/.*?\r\n\r\n)", re.DOTALL)
_CONTENT_LENGTH_RE = re.compile(rb"\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_MAX_HEADER_BYTES = 16 << 20
_GZIP_LEVEL = 4


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of `payload` in uppercase base32, encoded 40 bits at a time."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.translate(
            F.concat(*(F.lpad(part, 8, "0") for part in parts)),
            _RADIX32_DIGITS,
            _BASE32_ALPHABET,
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def extract_header_field(headers: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    warc_header = F.substring_index(headers.cast("string"), _BLANK_LINE, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _build_headers(
    fields: Mapping[str, Column | str], http_header: Column, payload_size: Column
) -> Column:
    fields = {**fields, "Content-Length": F.octet_length(http_header) + payload_size}
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    warc_header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
    return F.concat(warc_header, http_header).cast("binary")


def build_response_records(
    pages: DataFrame, crawled_at: str = UNKNOWN_DATE
) -> DataFrame:
    """Build a response record (`page_id`, `headers`, `payload`) for each page.

    The payload is the UTF-8 encoded `html`, or empty if that is null. A null `url` becomes
    `about:blank`, and line breaks in URLs are percent-encoded. Record IDs are derived from the
    page, so duplicate rows produce identical records.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    for character in _CRLF:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    df = df.withColumn("digest", payload_digest(F.col("payload")))

    payload_size = F.octet_length("payload")
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4})(...)(...)(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": crawled_at,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": _HTTP_RESPONSE,
    }
    http_prefix = _CRLF.join(
        ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", ""]
    )
    http_header = F.concat(
        F.lit(f"{http_prefix}Content-Length: "), payload_size, F.lit(_BLANK_LINE)
    )
    return df.select(
        "page_id",
        _build_headers(fields, http_header, payload_size).alias("headers"),
        "payload",
    )


def build_revisit_headers(
    headers: Column, original_headers: Column, digest: Column
) -> Column:
    """Convert response `headers` to a revisit of the original record with the same `digest`.

    Fields that don't describe the omitted payload are preserved.
    """
    header_text = headers.cast("string")
    warc_header = F.substring_index(header_text, _BLANK_LINE, 1)
    http_header = F.substring(
        headers, F.octet_length(warc_header) + len(_BLANK_LINE) + 1, F.length(headers)
    )
    fields = {
        "WARC-Type": F.lit("revisit"),
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": extract_header_field(original_headers, "WARC-Record-ID"),
        "WARC-Refers-To-Target-URI": extract_header_field(
            original_headers, "WARC-Target-URI"
        ),
        "WARC-Refers-To-Date": extract_header_field(original_headers, "WARC-Date"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "Content-Length": F.octet_length(http_header),
    }
    preserved_lines = F.regexp_replace(
        warc_header, rf"(?i)\r\n(WARC-Block-Digest|{'|'.join(fields)}):[^\r]*", ""
    )
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(
        F.concat_ws(_CRLF, preserved_lines, *lines, F.lit(_CRLF)).cast("binary"),
        http_header,
    )


def _gzip_record(record: bytes) -> bytes:
    """Compress `record` as a gzip member, omitting the final zero byte.

    The text writer restores that byte as the line separator. A member ends with the high byte of
    its uncompressed size, so an empty member is appended when that byte is nonzero.
    """
    member = gzip.compress(record + _BLANK_LINE.encode(), _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _gzip_records(records: pa.Array) -> pa.Array:
    return pa.array(map(_gzip_record, as_bytes(records)), pa.binary())


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write `records` to a new directory of `.warc.gz` files.

    Each record is a separate gzip member so that indexers and replay tools can seek to it. Spark's
    text writer passes bytes through unchanged and commits a file only if its task succeeds.
    """
    spark = records.sparkSession
    gzip_udf = tasks.make_arrow_udf(spark, _gzip_records, pa.binary())
    lines_df = records.select(gzip_udf(F.concat("headers", "payload")).cast("string"))
    with tasks.freeing_shuffles(spark):
        lines_df.write.text(output_dir, "none", lineSep="\0")
    for name in files.list_folder(spark, output_dir):
        if name.endswith(".txt"):
            warc_name = name.removesuffix(".txt") + ".warc.gz"
            files.rename(
                spark, files.join(output_dir, name), files.join(output_dir, warc_name)
            )


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Reassemble a task's lines into the original bytes, yielding (file path, chunk) pairs."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch["file"]), 0
        for path, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield path, b"\n".join(
                [*batch["line"][start:end].to_numpy(zero_copy_only=False), b""]
            )
            start = end


def _parse_file(path: str, chunks: Iterator[bytes]) -> Iterator[dict]:
    buffer, consumed = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        rows, position = [], 0
        while header := _HEADER_RE.match(buffer, position):
            if not (length := _CONTENT_LENGTH_RE.search(header[1])):
                raise ValueError(
                    f"{path}: the record at byte {consumed + position} has no length"
                )
            (start, payload_start), end = header.span(1), header.end() + int(length[1])
            if end + len(_BLANK_LINE) > len(buffer):
                break
            if _HTTP_CONTENT_TYPE_RE.search(header[1]):
                separator_pos = buffer.find(_BLANK_LINE.encode(), payload_start, end)
                payload_start = (
                    end if separator_pos < 0 else separator_pos + len(_BLANK_LINE)
                )
            rows.append(
                (
                    path,
                    consumed + start,
                    buffer[start:payload_start],
                    buffer[payload_start:end],
                )
            )
            position = end
        del buffer[:position]
        consumed += position
        if rows:
            yield dict(zip(_RECORD_SCHEMA.names, zip(*rows, strict=True), strict=True))
        if not header and len(buffer) > _MAX_HEADER_BYTES:
            break
    if buffer.strip():
        raise ValueError(f"{path}: no whole WARC record at byte {consumed}")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path, chunks in groupby(_iter_file_chunks(batches), lambda chunk: chunk[0]):
        yield from _parse_file(path, (chunk for _, chunk in chunks))


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all `.warc.gz` files in `input_dir` as (`file`, `offset`, `headers`, `payload`) rows.

    Each file is streamed by one task, so memory is bounded by the largest record. Records are split
    by declared length, regardless of payload content. A corrupt or truncated file fails the job.
    """
    lines_df = spark.read.text(
        input_dir, lineSep="\n", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    binary_lines_df = lines_df.selectExpr(
        "_metadata.file_path as file", "cast(value as binary) as line"
    )
    return tasks.map_batches(binary_lines_df, _parse_batches, _RECORD_SCHEMA)
