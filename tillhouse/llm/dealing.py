"""Assign rows to partitions of bounded size, even when one row is heavily duplicated.

Hash partitioning spreads all rows except exact duplicates, such as a billion empty texts without
an id. To handle that skew, duplicates are counted and expanded again with a copy number as salt.
Unlike a row's position in a partition, the copy number is deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import stored

_COPIES_PER_CHUNK = 1 << 12


def partition_texts(
    texts: DataFrame,
    partition_col: str,
    size: Column,
    target_bytes: int,
    min_parts: int = 1,
) -> tuple[DataFrame, int]:
    """Return `texts` (doc_id, text) with an added `partition_col`, and the number of partitions.

    The total `size` of each partition is about `target_bytes`, and the assignment is independent of
    the input partitioning. Only hashes are shuffled to compute it, unless duplicates cause skew.
    """
    row_hash = F.xxhash64("doc_id", "text")
    hash_counts = texts.groupBy(row_hash).agg(
        F.max(size).alias("size"), F.count("*").alias("copies")
    )
    total_bytes, is_skewed = measure_size_and_skew(
        hash_counts, F.col("size"), target_bytes
    )
    num_partitions = max(min_parts, total_bytes // target_bytes + 1)
    partition_id = F.pmod(row_hash, F.lit(num_partitions))
    if is_skewed:
        texts = explode_copies(stored(count_copies(texts)))
        partition_id = (partition_id + F.col("copy")) % num_partitions
    return texts.withColumn(partition_col, partition_id).drop("copy"), num_partitions


def measure_size_and_skew(
    counts_df: DataFrame, size: Column, target_bytes: int
) -> tuple[int, bool]:
    """Return the total `size` of all `copies`, and whether any row's duplicates exceed the target."""
    total_bytes, max_duplicate_bytes = counts_df.agg(
        F.sum(F.col("copies") * size), F.max((F.col("copies") - 1) * size)
    ).first()
    return total_bytes or 0, (max_duplicate_bytes or 0) > target_bytes


def count_copies(df: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct row. Each task shuffles a duplicated row only once."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Expand each row into `copies` rows, numbered from 1 in `copy`, in parallel across tasks."""
    shuffle_partitions = int(
        counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_CHUNK))
    chunks = counts_df.withColumn("copy", F.explode(chunk_starts))
    chunk_end = F.least(F.col("copy") + _COPIES_PER_CHUNK - 1, "copies")
    return (
        chunks.repartition(shuffle_partitions, *chunks.columns)
        .withColumn("copy", F.explode(F.sequence("copy", chunk_end)))
        .drop("copies")
    )
