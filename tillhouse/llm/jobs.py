"""Job entry points that run the operators on stored tables and output texts, findings or files.

`documents` is the path of any Parquet table with `doc_id` and `text`, so one job's saved output
can be the next job's input. Models are trained once, saved to a folder, and loaded from there.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import secret_scan
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import LanguageModel, fit_language_model, with_language
from tillhouse.llm.lines import remove_duplicate_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import SequenceCapacity, pack_documents
from tillhouse.llm.quality import QualityRules, clean_documents
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.revisits import resolve_revisits, write_deduplicated
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.warc import read_records
from tillhouse.sources.files import FileSystem

LANGUAGE_MODEL = "languages.npz"
SECRET_FILTER = "secrets.json"


def train_language_model(
    spark: SparkSession, documents: str, model_folder: str
) -> DataFrame:
    """Train a language model on documents that have a `lang`, save it, and return its languages.

    Raises an error rather than overwriting an existing model in `model_folder`.
    """
    model = fit_language_model(spark.read.parquet(documents))
    FileSystem(spark, model_folder).create(
        model_folder, LANGUAGE_MODEL, model.to_bytes()
    )
    return spark.tvf.explode(F.lit(model.languages).cast("array<string>")).toDF("lang")


def predict_languages(
    spark: SparkSession, documents: str, model_folder: str
) -> DataFrame:
    """Add each document's predicted language and language spans using a saved model."""
    model_bytes = FileSystem(spark, model_folder).read(
        f"{model_folder}/{LANGUAGE_MODEL}"
    )
    return with_language(
        spark.read.parquet(documents), LanguageModel.from_bytes(model_bytes)
    )


def list_secret_candidates(
    spark: SparkSession, documents: str, path_column: str | None = None
) -> DataFrame:
    """Return all candidate credentials, in plaintext, for manual `is_secret` labelling."""
    return secret_scan.find_candidates(spark.read.parquet(documents), path_column)


def train_secret_filter(
    spark: SparkSession, documents: str, findings: str, model_folder: str
) -> DataFrame:
    """Train a secret filter on labelled `findings`, save it, and return its cue words.

    The dictionary is built from the documents. Raises an error rather than overwriting an
    existing filter in `model_folder`.
    """
    dictionary = secret_scan.build_corpus_dictionary(spark.read.parquet(documents))
    model = secret_scan.fit_secret_filter(spark.read.parquet(findings), dictionary)
    fs = FileSystem(spark, model_folder)
    fs.create_text(model_folder, SECRET_FILTER, json.dumps(asdict(model)))
    return spark.range(1).select(
        F.lit(model.alarming).cast("array<string>").alias("alarming"),
        F.lit(model.calming).cast("array<string>").alias("calming"),
    )


def find_secrets(
    spark: SparkSession,
    documents: str,
    model_folder: str,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Locate credentials using a saved filter, omitting their values and surrounding text."""
    model_json = FileSystem(spark, model_folder).read_text(
        f"{model_folder}/{SECRET_FILTER}"
    )
    model = secret_scan.SecretFilter(**json.loads(model_json))
    findings = secret_scan.scan_secrets(
        spark.read.parquet(documents), model, path_column, threshold
    )
    length = F.length("value").alias("length")
    return findings.filter("is_secret").select(
        "doc_id", "path", "start", length, "score"
    )


def filter_by_quality(
    spark: SparkSession, documents: str, max_loss_percent: int = 50
) -> DataFrame:
    """Strip menus, notices and noise, and drop documents that lose too much text as a result."""
    docs = spark.read.parquet(documents)
    wrapped_docs = docs.select("text", F.struct("*").alias("original"))
    cleaned_docs = clean_documents(
        wrapped_docs, QualityRules(max_loss_percent=max_loss_percent)
    ).filter("kept")
    row = F.col("original").withField("text", F.col("clean_text"))
    return cleaned_docs.select(row.alias("row")).select("row.*")


def deduplicate_document_lines(
    spark: SparkSession,
    documents: str,
    max_distance: int = 5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and add the removed line numbers."""
    return remove_duplicate_lines(
        spark.read.parquet(documents), max_distance, min_similarity
    )


def remove_repeated_passages(
    spark: SparkSession, documents: str, min_length: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; return `doc_id`, `text` and the removed `spans`.

    If a removal splits a multi-byte character, its remaining bytes become U+FFFD.
    """
    deduplicated = remove_repeats(spark.read.parquet(documents), min_length)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return deduplicated.select("doc_id", text.alias("text"), "spans")


def deduplicate_corpus(
    spark: SparkSession, documents: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    )


def decontaminate_documents(
    spark: SparkSession, documents: str, benchmark: str, window: int = 10
) -> DataFrame:
    """Drop documents that share `window` consecutive words with an item in the `benchmark` table."""
    return drop_contaminated(
        spark.read.parquet(documents), spark.read.parquet(benchmark), window
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    vocabulary: str,
    end_id: int,
    tokens: int = 4096,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Tokenize the documents with a `vocabulary` file and pack their token ids into sequences."""
    tokenizer = Tokenizer.load(vocabulary, tokenizer_folder)
    return pack_documents(
        spark.read.parquet(documents), tokenizer, end_id, SequenceCapacity(tokens)
    )


def deduplicate_archives(
    spark: SparkSession, archives: str, new_folder: str, min_bytes: int = 0
) -> DataFrame:
    """Rewrite WARC responses and revisits with deduplicated payloads, and count records by type.

    Raises ValueError before writing anything if a revisit's response is missing from `archives`.
    """
    captures = resolve_revisits(read_records(spark, archives))
    if orphan := captures.filter(F.col("payload").isNull()).select("record_id").first():
        raise ValueError(
            f"{archives} lacks the response that {orphan.record_id} revisits"
        )
    write_deduplicated(captures, new_folder, min_bytes)
    return read_records(spark, new_folder).groupBy("record_type").count()
