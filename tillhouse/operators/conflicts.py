"""Key conflict resolution: deduplication and inserts that skip existing keys.

Deduplication uses an aggregation rather than a window, so the rows of a hot key are combined
map-side before the shuffle.
"""

from collections.abc import Callable, Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID_RANGES = 32


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per `key`, ordered by `order_by`."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per `key`, ordered by `order_by`."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def get_stored_matches(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a large `stored` table whose `key` occurs in `batch`.

    If the batch is small enough for Spark to broadcast, the table is scanned but not shuffled.
    An outer or anti join with the batch on the left would always shuffle it.
    """
    return stored.join(batch.select(*key).distinct(), list(key), "left_semi")


def filter_new_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose `key` is not in `stored`."""
    existing_keys = get_stored_matches(stored.select(*key), batch, key)
    return batch.join(existing_keys, list(key), "left_anti").select(batch.columns)


def insert_ignore(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows INSERT IGNORE would add: the first by `order_by` for each new `key`."""
    return filter_new_keys(first_per_key(batch, key, order_by), stored, key)


def filter_new_or_earlier(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` that have a new `key` or precede its stored row by `order_by`."""
    sort_key = F.struct(*order_by)
    existing = get_stored_matches(stored, batch, key).select(
        *key, sort_key.alias("_held")
    )
    return (
        batch.join(existing, list(key), "left")
        .filter(F.col("_held").isNull() | (sort_key < F.col("_held")))
        .select(batch.columns)
    )


def merge_aggregates(
    increments: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    **agg_fns: Callable[[str], Column],
) -> DataFrame:
    """Return updated rows for the keys in `increments`, merged with any matching stored rows.

    Columns are summed unless `agg_fns` specifies another aggregate function for them.
    """
    agg_exprs = [
        agg_fns.get(field.name, F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in increments.schema
        if field.name not in key
    ]
    existing = get_stored_matches(stored, increments, key).select(increments.columns)
    return increments.unionByName(existing).groupBy(*key).agg(*agg_exprs)


def build_id_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a filter of at most `MAX_ID_RANGES` ranges covering every `column` value in `batch`.

    Tables are appended in id order, so Parquet statistics let the filtered scan skip most data
    older than the batch. Ids are bucketed by their distance from the batch median, so a
    late-arriving id gets its own narrow range instead of widening the others.
    """
    value = F.col(column)
    ids = batch.select(column).dropna()
    distance = (
        value.cast("double") - ids.agg(F.percentile_approx(column, 0.5, 100)).scalar()
    )
    bucket = F.floor(16 * F.signum(distance) * F.log1p(F.abs(distance)))
    buckets = (
        ids.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(F.min(value), F.max(value))
    )
    intervals = sorted((low, high) for _, low, high in buckets.collect())
    if not intervals:
        return F.lit(False)
    gaps = [(previous[1], current[0]) for previous, current in pairwise(intervals)]
    widest_gaps = sorted(
        nlargest(MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [intervals[0][0], *chain.from_iterable(widest_gaps), intervals[-1][1]]
    ranges = (
        f"{column} >= {low}L AND {column} <= {high}L"
        for low, high in batched(bounds, 2)
    )
    return F.expr(" OR ".join(ranges))


def prune_by_id_ranges(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter `stored` to the id ranges of `batch`; see `build_id_range_filter`."""
    return stored.filter(build_id_range_filter(batch, column))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated `key` values with their `count`."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*key, *order_by)]
    deduped = df.groupBy(*key).agg(
        agg_fn(F.struct(*order_by, *value_columns)).alias("_winner")
    )
    return deduped.select(*key, "_winner.*").select(df.columns)
