"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_in_broadcast

# Maximum number of keys to salt. Any other key has under 1/128 of the rows and is joined as usual.
MAX_HOT_KEYS = 128
ROWS_PER_SALT = 256

_SALT = "_salt"


def salted_group_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `groups_df`, salting the largest groups to distribute them across tasks.

    `groups_df` has one row per key, with the number of matching rows in `members`; it is read
    twice, so it should be materialized. `spread_by` is hashed to derive the salt and must be mostly
    unique within a group. `how` is "inner" or "left".
    """
    return _salted_join(df, groups_df, keys, spread_by, how, counts=groups_df)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keys_df: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `keys`, salting the most frequent keys.

    Key frequencies come from `keys_df`, which should have roughly the same keys as `df` but be
    cheap to read. If `lookup_df` is small enough, it is broadcast and the count is skipped.
    """
    if fits_in_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    counts = keys_df.groupBy(*keys).agg(F.count("*").alias("members"))
    return _salted_join(df, lookup_df, keys, df.columns, how, counts)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str,
    counts: DataFrame,
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    hot_keys = counts.filter(F.col("members") > ROWS_PER_SALT).orderBy(
        F.desc("members")
    )
    hot_key_counts = dict(hot_keys.select(key_hash, "members").take(MAX_HOT_KEYS))
    if not hot_key_counts:
        return df.join(lookup_df, list(keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        f"{key}L, {min(num_partitions, count // ROWS_PER_SALT + 1)}"
        for key, count in hot_key_counts.items()
    )
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(entries)})"), key_hash), F.lit(1)
    )
    salted_df = df.withColumn(_SALT, F.pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)
