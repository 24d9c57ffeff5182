"""Row-level reports that run each operator with production settings on a folder of tables.

The reports contain digests instead of text and token ids, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import read_table, text_or_empty
from tillhouse.llm.language import fit_language_model, with_language
from tillhouse.llm.lines import remove_duplicate_lines
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import clean_documents
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.revisits import (
    pages_to_captures,
    resolve_revisits,
    write_deduplicated,
)
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.warc import read_records, sha1_digest
from tillhouse.scratch import create_scratch_folder

PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document as 50-byte matches with an earlier document."""
    return remove_repeats(read_table(spark, folder, "documents"), min_length=50).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the 4,096-token training sequences."""
    docs = read_table(spark, folder, "documents")
    return pack_for_training(docs, tokenizer_folder).drop("token_ids")


def pack_for_training(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run `pack_documents` with the production vocabulary and checksum each chunk's token ids."""
    tokenizer = Tokenizer.load(PACKING_VOCABULARY, tokenizer_folder, wordwise=True)
    return pack_documents(docs, tokenizer, END_ID).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after line filtering."""
    return clean_documents(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    folder: str,
    archive_dir: str | None = None,
    date: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Archive the pages with deduplicated payloads, then read them back and report each record."""
    archive_dir = archive_dir or f"{create_scratch_folder(spark, 'archives')}/pages"
    write_deduplicated(
        pages_to_captures(read_table(spark, folder, "pages"), date), archive_dir
    )
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "measured_digest": sha1_digest(F.col("payload")),
    }
    headers = (
        read_records(spark, archive_dir)
        .withColumns(metrics)
        .drop("http_head", "payload")
    )
    return resolve_revisits(headers, restore=list(metrics)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("measured_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines removed as duplicates or variants of earlier ones, and the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    n_lines = F.when(text_or_empty() == "", 0).otherwise(n_newlines + 1)
    return remove_duplicate_lines(
        docs.withColumn("n_lines", n_lines.cast("long"))
    ).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        F.length(text_or_empty()).cast("long").alias("kept_chars"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    cache_dir: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds 512 tokens."""
    tokenizer = Tokenizer.load(COUNTING_VOCABULARY, tokenizer_folder, wordwise=True)
    return count_tokens(
        read_table(spark, folder, "documents"), tokenizer, cache_dir
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and its component's smallest id (Hamming distance <= 2)."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda total, span: total + span["length"]
    )
