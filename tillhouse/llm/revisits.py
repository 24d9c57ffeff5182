"""Deduplicate WARC payloads using revisit records, and resolve revisits back to their payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.dealing import count_copies, measure_size_and_skew, explode_copies
from tillhouse.llm.documents import stored
from tillhouse.llm.warc import HTTP_RESPONSE, sha1_digest, write_records
from tillhouse.operators.skew import salted_group_join

# The WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_HEADER_BYTES = 512


def pages_to_captures(pages: DataFrame, date: str) -> DataFrame:
    """Convert `pages` (page_id, url, html) to captures dated `date`, e.g. "2025-01-01T00:00:00Z".

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.lit(date).alias("date"),
        F.format_string(HTTP_HEADER_TEMPLATE, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_deduplicated(
    captures: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = 32 << 20
) -> None:
    """Write one WARC record per capture to a new `folder`, deduplicating payloads.

    `captures` has page_id, url, date, http_head and payload, as returned by `pages_to_captures` or
    `resolve_revisits`. Among identical payloads of at least `min_bytes`, the capture with the
    largest page_id is written as a response and the rest as revisits. Smaller payloads are always
    responses. Record IDs, digests and references are regenerated. Each archive holds about
    `archive_bytes` before compression.

    Only headers are grouped by payload digest. Payloads are shuffled once, by capture, so even a
    payload shared by a third of all pages causes no skew. Nor does a row duplicated that often.

    A null payload is treated as empty and a null url as "about:blank". A null page_id sorts lowest,
    and ties are broken by latest date, then by url. Among duplicate rows, one may be the response
    and the rest its revisits. Other columns are ignored. Empty input produces a folder with no
    records.
    """
    captures = _with_digests(captures)
    header = F.struct("page_id", "date", "url", "capture").alias("header")
    size = F.length("payload").cast("long").alias("size")
    headers = stored(count_copies(captures.select("payload_digest", header, size)))
    originals = stored(
        headers.filter(F.col("size") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("header").alias("original"), F.sum("copies").alias("members"))
        .filter(F.col("members") > 1)
    )
    duplicates = salted_group_join(
        headers, originals, ["payload_digest"], spread_by=["header"]
    )
    duplicates = stored(duplicates.select("header.capture", "original"))

    total_bytes, is_skewed = measure_size_and_skew(
        headers, F.col("size") + _HEADER_BYTES, archive_bytes
    )
    cores = captures.sparkSession.sparkContext.defaultParallelism
    n_archives = max(total_bytes // archive_bytes + 1, min(cores, total_bytes >> 20))
    if is_skewed:
        partitioned = explode_copies(
            count_copies(captures).join(duplicates, "capture", "left")
        )
        partitioned = partitioned.repartition(n_archives, "capture", "copy")
    else:
        copy_number = F.row_number().over(
            Window.partitionBy("capture").orderBy("capture")
        )
        partitioned = captures.repartition(n_archives, "capture").withColumn(
            "copy", copy_number
        )
        partitioned = partitioned.join(
            duplicates.repartition(n_archives, "capture"), "capture", "left"
        )
    write_records(_to_warc_records(partitioned), folder)


def resolve_revisits(
    records: DataFrame, restore: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return responses and revisits, filling each revisit's `restore` columns from its response.

    A revisit is joined to its response on `refers_to`, falling back to the payload digest. The
    response's `record_id` and `page_id` are added as the `original` struct, which is null for
    responses. If a revisit's response is missing from `records`, both `original` and the restored
    columns are null. Omit the payload from `records` and `restore` to shuffle only headers.
    """
    records = stored(records.filter(F.col("record_type").isin("response", "revisit")))
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").select(
        F.struct("refers_to", "payload_digest").alias("reference"),
        F.struct("*").alias("row"),
    )
    by_id = responses.select(F.col("record_id").alias("named")).distinct()
    by_digest = responses.groupBy("payload_digest").agg(
        F.max("record_id").alias("alike")
    )
    references = (
        revisits.groupBy("reference")
        .agg(F.count("*").alias("members"))
        .join(by_id, F.col("reference.refers_to") == F.col("named"), "left")
        .join(
            by_digest,
            F.col("reference.payload_digest") == F.col("payload_digest"),
            "left",
        )
        .select("reference", "members", F.coalesce("named", "alike").alias("record_id"))
    )
    original = F.struct("record_id", "page_id")
    contents = responses.select(
        "record_id", original.alias("original"), F.struct(*restore).alias("restored")
    )
    matched = stored(
        references.join(contents, "record_id").dropDuplicates(["reference"])
    )

    row = F.col("row").withField("original", F.col("original"))
    for name in restore:
        row = row.withField(name, F.col("restored")[name])
    resolved = salted_group_join(
        revisits, matched, ["reference"], ["row.record_id"], "left"
    )
    resolved = resolved.select(row.alias("row")).select("row.*")
    return responses.withColumn("original", F.when(F.lit(False), original)).unionByName(
        resolved
    )


def _with_digests(captures: DataFrame) -> DataFrame:
    """Add `payload_digest` and a `capture` column holding a digest of the whole row."""
    filled = captures.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        "date",
        "http_head",
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    ).withColumn("payload_digest", sha1_digest(F.col("payload")))
    row_json = F.to_json(
        F.struct("page_id", "url", "date", "http_head", "payload_digest")
    )
    return filled.withColumn("capture", F.sha2(row_json, 256))


def _to_warc_records(captures: DataFrame) -> DataFrame:
    original = F.col("original")
    is_copy = F.col("copy") > 1
    is_revisit = original.isNotNull() & (
        is_copy | (original["capture"] != F.col("capture"))
    )
    return captures.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "record_id": _record_id(F.col("capture"), F.col("copy")),
            "refers_to": F.when(is_revisit, _record_id(original["capture"], F.lit(1))),
            "refers_to_url": F.when(is_revisit, original["url"]),
            "refers_to_date": F.when(is_revisit, original["date"]),
            "profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "content_type": F.when(F.length("http_head") > 0, HTTP_RESPONSE),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def _record_id(capture: Column, copy_number: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = F.md5(F.concat_ws(" ", capture, copy_number))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
