"""Base views over the source tables, shared by most plans.

A sale is an order item whose order exists and has a timestamp. Plans that need no product detail
start from `get_orders_with_totals`, which pre-aggregates items so that the join shuffles only one
row per order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import partial_sum_tally, with_tally
from tillhouse.operators.sizing import fits_in_broadcast
from tillhouse.sources.source import Source


def filter_dated_orders(orders_df: DataFrame) -> DataFrame:
    """Keep orders with a non-null timestamp and derive `order_date` from it."""
    timestamp = F.col("order_timestamp")
    return orders_df.filter(timestamp.isNotNull()).withColumn(
        "order_date", timestamp.cast("date")
    )


def with_dated_order(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Inner join items to their dated orders and add each line's `tally`."""
    return with_tally(items_df.join(filter_dated_orders(orders_df), "order_id"))


def sale_lines(source: Source) -> DataFrame:
    return with_dated_order(source.order_items, source.orders)


def aggregate_by_order(items_df: DataFrame, *header_aggs: Column) -> DataFrame:
    """Aggregate items per order id, returning `header_aggs`, then `lines`, `units` and `tally`."""
    measure_aggs = [
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        partial_sum_tally(),
    ]
    return with_tally(items_df).groupBy("order_id").agg(*header_aggs, *measure_aggs)


def get_orders_with_totals(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return each dated order that has items, with its item totals."""
    return aggregate_by_order(items_df).join(filter_dated_orders(orders_df), "order_id")


def aggregate_by_product_group(
    lines_df: DataFrame,
    lookup_df: DataFrame,
    *group_by: Column | str,
    how: str = "inner"
) -> DataFrame:
    """Aggregate sale lines to `lines`, `units` and `tally` per `group_by` and product group.

    `lookup_df` has two columns: the join key (a product id or key also in `lines_df`) and the
    product group. A small lookup table is broadcast. For a large one, lines are pre-aggregated per
    product so that best-selling products do not skew the join. With `how="left"`, lines with no
    match in `lookup_df` form a null group.
    """
    join_key, group_col = lookup_df.columns
    measure_aggs = [
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        partial_sum_tally(),
    ]
    sales_df = lines_df.select(
        *group_by,
        join_key,
        F.lit(1).alias("lines"),
        F.col("quantity").alias("units"),
        "tally"
    )
    group_by_names = sales_df.columns[: len(group_by)]
    if fits_in_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        sales_df = sales_df.groupBy(join_key, *group_by_names).agg(*measure_aggs)
    return (
        sales_df.join(lookup_df, join_key, how)
        .groupBy(*group_by_names, group_col)
        .agg(*measure_aggs)
    )


def with_category(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Add the category name to products, dropping those with no matching category."""
    return products_df.join(categories_df, "category_id").select(
        "product_id", "category_id", "category_name", "name", "price"
    )


def with_region(branches_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add the region name to branches, dropping those with no matching region."""
    return branches_df.join(regions_df, "region_id").select(
        "branch_id", "city", "region_id", F.col("name").alias("region_name")
    )
