"""Round-trip tests for WARC files and revisit records. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import to_multiset, table, with_conflicting_columns
from tillhouse.llm.revisits import (
    pages_to_captures,
    resolve_revisits,
    write_deduplicated,
)
from tillhouse.llm.warc import read_records

PAGES = "page_id url html"
DATE = "2025-01-01T00:00:00Z"
EDGE_CASE_PAYLOAD = "é\x00🙂\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def round_trip_archive(spark, output_dir, rows, **options):
    captures_df = pages_to_captures(
        with_conflicting_columns(table(spark, rows, PAGES)), DATE
    )
    write_deduplicated(captures_df, str(output_dir), **options)
    return read_records(spark, str(output_dir))


def build_warc_record(block, **headers):
    header_lines = [
        f"{name.replace('_', '-')}: {value}" for name, value in headers.items()
    ]
    warc_header = "\r\n".join(
        ["WARC/1.0", *header_lines, f"content-length: {len(block)}", "", ""]
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def test_payloads_are_deduplicated_and_round_trip(shuffling_spark, tmp_path):
    rows = [(i, f"https://a.example/{i}", "not found") for i in range(700)]
    rows += [
        (800, None, None),
        (801, "https://b.example/", ""),
        *[(803, "twice", "same")] * 2,
    ]
    rows += [
        (802, "https://c.example/\r\nWARC-Type: forged", EDGE_CASE_PAYLOAD),
        (None, "no id", EDGE_CASE_PAYLOAD),
    ]
    records_df = round_trip_archive(
        shuffling_spark, tmp_path / "out", rows, archive_bytes=100_000
    )
    assert to_multiset(
        records_df.filter("length(payload) > 0").select("page_id", "payload").collect()
    ) == to_multiset(
        [(699, b"not found"), (802, EDGE_CASE_PAYLOAD.encode()), (803, b"same")]
    )
    resolved = resolve_revisits(records_df).collect()
    assert to_multiset((row.page_id, row.payload) for row in resolved) == to_multiset(
        (page_id, (html or "").encode()) for page_id, _, html in rows
    )
    assert to_multiset(
        (row.page_id, row.original.page_id) for row in resolved if row.original
    ) == to_multiset(
        [*((i, 699) for i in range(699)), (800, 801), (None, 802), (803, 803)]
    )
    assert len({row.record_id for row in resolved}) == len(rows)
    for row in resolved:
        digest = base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        assert row.payload_digest == f"sha1:{digest}"


def test_writes_valid_warc_with_one_gzip_member_per_record(spark, tmp_path):
    round_trip_archive(
        spark, tmp_path / "out", [(1, "u1", "small"), (2, "u2", "small")], min_bytes=6
    )
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    remaining = path.read_bytes()
    for _ in range(2):
        decompressor = zlib.decompressobj(31)
        warc_header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        assert warc_header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert warc_header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert base64.b32encode(hashlib.sha1(block[:-4]).digest()) in warc_header
        assert block.startswith(b"HTTP/1.1 200") and block.endswith(
            b"\r\n\r\nsmall\r\n\r\n"
        )
        remaining = decompressor.unused_data
    assert remaining == b""


def test_records_larger_than_16_mb_round_trip(spark, tmp_path):
    html_expr = "repeat('ab', 9000000 + int(id)) AS html"
    pages_df = spark.range(2).selectExpr("id AS page_id", "'u' AS url", html_expr)
    write_deduplicated(pages_to_captures(pages_df, DATE), str(tmp_path / "out"))
    sizes = (
        read_records(spark, str(tmp_path / "out"))
        .selectExpr("length(payload)")
        .collect()
    )
    assert to_multiset(sizes) == to_multiset([(18_000_000,), (18_000_002,)])


def test_third_party_archives_are_resolved_and_rewritten(spark, tmp_path):
    common_headers = {
        "Content_Type": "application/http;\r\n msgtype=response",
        "WARC_Date": DATE,
    }
    http_head = b"HTTP/1.1 404 Not Found\r\n\r\n"
    body = b"\xff\xfebinary"

    def build_capture(record_type, record_id, block, digest):
        record_headers = {
            "WARC_Type": record_type,
            "WARC_Record_ID": record_id,
            "WARC_Payload_Digest": digest,
        }
        return build_warc_record(block, **record_headers, **common_headers)

    responses = [
        build_capture("response", record_id, http_head + body, "md5:1")
        for record_id in ("<a>", "<b>")
    ]
    (tmp_path / "one.warc").write_bytes(
        build_warc_record(b"x: y", WARC_Type="warcinfo") + b"".join(responses)
    )
    revisits = build_capture("revisit", "<c>", http_head, "md5:1") + build_capture(
        "revisit", "<d>", http_head, "md5:2"
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(revisits))

    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    expected_payloads = {"<a>": body, "<b>": body, "<c>": body, "<d>": None}
    assert (
        dict(resolved_df.select("record_id", "payload").collect()) == expected_payloads
    )
    write_deduplicated(resolved_df.filter("payload IS NOT NULL"), str(tmp_path / "out"))
    rewritten_df = read_records(spark, str(tmp_path / "out"))
    assert to_multiset(
        rewritten_df.select("record_type", "http_head", "payload").collect()
    ) == to_multiset(
        [
            ("response", http_head, body),
            ("revisit", http_head, b""),
            ("revisit", http_head, b""),
        ]
    )


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_warc_record(b"0123456789", WARC_Type="resource")[:-9]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        resolve_revisits(round_trip_archive(spark, tmp_path / "out", [])).collect()
        == []
    )
