"""Global ranks and running aggregates that avoid moving a whole table or group to one task.

A standard window processes each window partition in one task: the whole table for a global rank,
or all of the walk-in customer's rows for a running total. These operators instead split the rows
into range partitions of roughly equal size, regardless of group boundaries. Each partition is
processed independently, then adjusted using a summary of the preceding partitions. The summary has
one or two rows per partition, regardless of table size.

The sort columns must uniquely identify each row.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize

_SLICE = "_slice"
_PLACE = "_place"
_GROUP = "_group"
_SHIFT = "_shift"


def with_rank(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `rank`, the 1-based position in `order`, and `ranked`, the total row count."""
    partitioned = _range_partition(df, order)
    partition_stats = (
        partitioned.groupBy(_SLICE).agg(F.min(_PLACE), F.count("*")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets.append({_SLICE: partition_id, _SHIFT: total_rows + 1 - first_row_id})
        total_rows += row_count
    # One row per shuffle partition, so this broadcast does not grow with the data.
    offsets = pa.Table.from_pylist(
        offsets, pa.schema({_SLICE: pa.int32(), _SHIFT: pa.int64()})
    )
    return partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), _SLICE
    ).select(
        *df.columns,
        (F.col(_PLACE) + F.col(_SHIFT)).alias("rank"),
        F.lit(total_rows).cast("bigint").alias("ranked"),
    )


def ntile_from_rank(tiles: int) -> Column:
    """Compute SQL NTILE from the `with_rank` columns. Remainder rows go to the first tiles."""
    row_index = F.col("rank") - 1
    total_rows = F.col("ranked")
    tile_size = _int_divide(total_rows, F.lit(tiles))
    remainder = total_rows % tiles
    large_tile_index = _int_divide(row_index, tile_size + 1)
    small_tile_index = _int_divide(
        row_index - remainder, F.greatest(tile_size, F.lit(1))
    )
    tile_index = F.when(large_tile_index < remainder, large_tile_index).otherwise(
        small_tile_index
    )
    return (tile_index + 1).cast("int")


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its `by` group.

    Each entry of `sums` adds the sum of its expression (0 for the first row). Each entry of
    `latest` adds the last non-null value of its expression (null if there is none). Row numbers,
    running totals, lags and forward fills can all be derived from these two aggregates.
    """
    sums, latest = sums or {}, latest or {}
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned = _range_partition(df, [*by, *order]).withColumn(_GROUP, group_key)
    window = (
        Window.partitionBy(_SLICE, *by)
        .orderBy(_PLACE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most two rows per shuffle partition, so this broadcast does not grow with the data.
    carryover = F.broadcast(_compute_partition_carryover(partitioned, sums, latest))
    return partitioned.join(carryover, [_SLICE, _GROUP], "left").select(
        *df.columns,
        *[
            (F.zeroifnull(F.sum(expr).over(window)) + F.zeroifnull(name)).alias(name)
            for name, expr in sums.items()
        ],
        *[
            F.coalesce(F.last(expr, ignorenulls=True).over(window), name).alias(name)
            for name, expr in latest.items()
        ],
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`. `_place` increases with `order`, by 1 within a partition.

    Partition bounds are sampled, so the result is materialized before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
        )
    )


def _compute_partition_carryover(
    partitioned: DataFrame, sums: Mapping[str, Column], latest: Mapping[str, Column]
) -> DataFrame:
    """Aggregate over preceding partitions for each partition's first and last group.

    Only these groups can span a partition boundary.
    """
    boundary_groups = partitioned.groupBy(_SLICE).agg(
        F.array(F.min_by(_GROUP, _PLACE), F.max_by(_GROUP, _PLACE)).alias("ends")
    )
    boundary_groups = F.broadcast(
        boundary_groups.select(_SLICE, F.explode("ends").alias(_GROUP))
    )
    partial_aggregates = (
        partitioned.join(boundary_groups, [_SLICE, _GROUP], "left_semi")
        .groupBy(_SLICE, _GROUP)
        .agg(
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
            *[
                F.max_by(expr, F.when(expr.isNotNull(), F.col(_PLACE))).alias(name)
                for name, expr in latest.items()
            ],
        )
    )
    window = (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partial_aggregates.select(
        _SLICE,
        _GROUP,
        *[F.sum(name).over(window).alias(name) for name in sums],
        *[F.last(name, ignorenulls=True).over(window).alias(name) for name in latest],
    )


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
