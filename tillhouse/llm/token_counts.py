"""Count tokens with a persistent cache, so each text is encoded only once per tokenizer."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import doc_rank, apply_text_udf, stored, text_or_empty
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.operators.skew import salted_group_join
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.files import FileSystem


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a `cached` flag for each input row.

    Counts are cached in `cache_dir`, keyed by tokenizer version and the SHA-256 of the normalised
    text. Lookups use only digests; each distinct cache miss is then encoded once and its count
    appended. Without `cache_dir`, the cache starts empty and lasts only as long as the application.
    Interrupted or repeated runs are safe because cache entries are deduplicated on read.

    Null text is treated as empty and has zero tokens. `normalise` can apply further cleanup, such
    as unifying line endings. Its output is both hashed and tokenized, so a count always matches its
    cache key. Duplicate rows and null IDs are counted as usual. Other columns are ignored, and
    empty input gives empty output.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir or create_scratch_folder(spark, 'token-counts')}/tokenizer={tokenizer.version}"
    text = F.coalesce(normalise(text_or_empty()), F.lit(""))
    texts = docs.select("doc_id", doc_rank(), text.alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = stored(
        texts.withColumn("n_bytes", F.octet_length("text").cast("long")).drop("text")
    )
    digests = rows.groupBy("digest").agg(
        F.min("doc_rank").alias("doc_rank"), F.count("*").alias("members")
    )
    cache_lookup = stored(digests.join(_read_cache(spark, folder), "digest", "left"))
    counts = cache_lookup.withColumn("cached", F.col("n_tokens").isNotNull())
    misses = counts.filter(~F.col("cached"))
    if not misses.isEmpty():
        encoded = stored(_tokenize_cache_misses(texts, stored(misses), tokenizer))
        encoded.select("digest", "n_tokens").hint("rebalance").write.mode(
            "append"
        ).parquet(folder)
        counts = counts.filter("cached").unionByName(encoded)
    joined = salted_group_join(
        rows, counts.drop("doc_rank"), ["digest"], spread_by=["doc_id"]
    )
    return joined.select("doc_id", "n_bytes", "n_tokens", "cached")


def _read_cache(spark: SparkSession, folder: str) -> DataFrame:
    paths = [folder] if FileSystem(spark, folder).exists(folder) else []
    entries = spark.read.schema("digest binary, n_tokens long").parquet(*paths)
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _tokenize_cache_misses(
    texts: DataFrame, misses: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    def count_batch(batch: pa.Array) -> pa.Array:
        return pa.array(tokenizer.encode(batch)[1])

    # Include the document ID in the join key so duplicate texts do not skew a single partition.
    join_keys = ["digest", "doc_rank"]
    n_tokens = apply_text_udf(
        texts.sparkSession, count_batch, "long", slice_bytes=4 << 20
    )
    uncached = (
        texts.select(*join_keys, "text")
        .join(misses, join_keys)
        .dropDuplicates(join_keys)
    )
    return uncached.withColumn("n_tokens", n_tokens).drop("text")
