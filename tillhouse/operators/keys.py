"""Surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_surrogate_keys(
    df: DataFrame, key: str, order_by: Sequence[str], above: int = 0
) -> DataFrame:
    """Prepend a unique `key` column with values greater than `above`, without a shuffle.

    Each partition uses its own id range, so keys have gaps. Sorting by the unique `order_by`
    columns makes keys deterministic across task retries. Re-evaluating the plan may partition it
    differently, so write the result and read keys only from the stored table.
    """
    new_key = F.monotonically_increasing_id() + (above + 1)
    return df.sortWithinPartitions(*order_by).select(new_key.alias(key), "*")


def fill_missing_keys(
    df: DataFrame, key: str, order_by: Sequence[str], above: int
) -> DataFrame:
    """Fill null `key` values using `with_surrogate_keys`, preserving existing keys."""
    keyed = with_surrogate_keys(df, "_new_key", order_by, above)
    return keyed.withColumn(key, F.coalesce(key, "_new_key")).drop("_new_key")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum `key` value, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0
