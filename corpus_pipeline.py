"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve their input columns, including extra columns with arbitrary names.
Texts are never truncated, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import read_table, stored
from tillhouse.llm.language import fit_language_model, filter_by_language_score
from tillhouse.llm.lines import remove_duplicate_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import pack_for_training


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single corpus language accounts for at least half of the words.

    The model is trained on rows with a `lang` label but scores each row on its text alone. Texts
    that are null or contain no letters are dropped; if no row is labelled, all others are kept.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs), min_score=0.5)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and update `n_chars`.

    Documents left blank by deduplication are dropped. Documents with no lines removed are
    unchanged, even if their text is null or empty. Rows with the same id and text get the same
    result, and null ids sort last.
    """
    removed_col = f"removed_{uuid.uuid4().hex}"
    deduped_df = remove_duplicate_lines(docs, report_as=removed_col)
    is_changed = F.size(removed_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_changed | F.col("text").rlike(r"\S")).drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked if the SimHashes of their three-word shingles are within Hamming distance
    2. Null, empty and blank texts form one cluster. Duplicate rows are reduced to one, and null
    ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Items shorter than ten words must match in full. Null and empty texts are kept. Ids are
    ignored, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 4,096-token sequences, returning one row per chunk.

    Every row is packed, including duplicates and rows with a null id. A null or empty text is
    encoded as just the end-of-text token.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
