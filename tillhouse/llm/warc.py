"""Read and write WARC 1.1 archives using Spark's built-in readers and commit protocol."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import ship_library
from tillhouse.sources.files import FileSystem

# Maps record columns to WARC header fields. Page-ID is an extension specific to this library.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "page_id": "Page-ID",
}
HTTP_RESPONSE = "application/http; msgtype=response"

# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 256
_COMPRESSION_LEVEL = 4


def sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC header format: "sha1:" followed by 32 base-32 digits."""
    chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(F.lit("sha1:"), F.translate(digits, _SPARK_DIGITS, _BASE32_DIGITS))


def write_records(records: DataFrame, folder: str) -> None:
    """Write one `.warc.gz` file per partition to a new `folder`, with one gzip member per record.

    `records` has the schema returned by `read_records`; null headers are omitted. Block lengths and
    digests are recomputed, and control characters in header values are percent-encoded.
    """
    spark = records.sparkSession
    ship_library(spark)
    block = F.concat(
        *[F.coalesce(part, F.lit(b"")) for part in ("http_head", "payload")]
    )
    rows = records.select(
        *[
            F.col(name).cast("string").alias(field)
            for name, field in HEADER_FIELDS.items()
        ],
        sha1_digest(block).alias("WARC-Block-Digest"),
        block.alias("block"),
    )
    # Spark has no binary writer, but its text writer passes bytes through unchanged. The line
    # separator supplies each member's trailing zero byte. Output from failed or duplicate task
    # attempts is never committed.
    members = rows.mapInArrow(_compress_batches, "member binary")
    members.select(F.col("member").cast("string")).write.text(
        folder, "none", lineSep="\0"
    )
    fs = FileSystem(spark, folder)
    for name in fs.names_in(folder):
        if name.endswith(".txt"):
            fs.rename(
                f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files at `path`, failing on corrupt files.

    Returns the `HEADER_FIELDS` columns, followed by `http_head` (empty if absent) and `payload`.
    Each task holds one compressed file in memory and parses its records in small batches.
    """
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    schema_ddl = ", ".join(f"{field.name} {field.type}" for field in _RECORD_SCHEMA)
    records = files.select("path", "content").mapInArrow(_parse_files, schema_ddl)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_RECORDS):
            rows = batch.slice(start, _BATCH_RECORDS).to_pylist()
            members = [_build_gzip_member(row.pop("block"), row) for row in rows]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_gzip_member(block: bytes, headers: dict[str, str | None]) -> bytes:
    """Compress a record into a gzip member, omitting the trailing zero byte."""
    lines = [
        f"{name}: {_escape_header_value(value)}"
        for name, value in headers.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    member = gzip.compress(
        header.encode() + block + b"\r\n\r\n", _COMPRESSION_LEVEL, mtime=0
    )
    # The last byte is the high byte of the uncompressed size, which is nonzero from 16 MiB up.
    # In that case, append an empty member so the output still ends in zero.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _escape_header_value(value: str) -> str:
    if value.isprintable():
        return value
    return "".join(c if c.isprintable() else quote(c) for c in value)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = pa.input_stream(
                content.as_buffer(), "gzip" if path.endswith(".gz") else None
            )
            yield from _batch_records(
                _parse_records(io.BufferedReader(stream, 1 << 16), path)
            )


def _parse_records(stream: io.BufferedReader, path: str) -> Iterator[dict]:
    while version := stream.readline():
        if not version.strip():
            continue
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not version.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError(f"{path} has a record without version or length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{path} ends inside a record")
        payload_start = 0
        if headers.get("content-type", "").startswith("application/http"):
            header_end = _HEAD_END.search(block)
            payload_start = header_end.end() if header_end else len(block)
        record = {
            name: headers.get(field.lower()) for name, field in HEADER_FIELDS.items()
        }
        yield record | {
            "http_head": block[:payload_start],
            "payload": block[payload_start:],
        }


def _parse_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers, field = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if field and line[0] in " \t":
            headers[field] += f" {line.strip()}"
        else:
            field, _, value = line.partition(":")
            headers[field := field.lower()] = value.strip()
    return headers


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"]) + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
