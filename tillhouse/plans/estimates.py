"""Approximate queries using fixed-size sketches, for when exact results cost too much shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, week_start
from tillhouse.functions.money import tally_amount, sum_tally
from tillhouse.functions.rules import count_or_zero
from tillhouse.plans.sales import filter_dated_orders
from tillhouse.plans.star import open_star
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft

# 2^14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KiB.
HLL_BITS = 14
# Quantile rank error is at most 1 / 2,000 of the row count.
QUANTILE_ACCURACY = 2_000
# Number of intermediate groups that per-split sketches are merged into before the final merge.
SKETCH_MERGE_GROUPS = 1_024


def buyer_sketches(source: Source) -> DataFrame:
    """Return the dated order count and an HLL sketch of customer ids per region and month."""
    sketch = F.hll_sketch_agg("customer_id", HLL_BITS)
    return (
        filter_dated_orders(source.orders)
        .groupBy("branch_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("orders"), sketch.alias("buyers"))
        .join(source.branches, "branch_id")
        .groupBy("region_id", "month_start")
        .agg(F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers"))
    )


def combine_buyer_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge any subset of stored sketches into order counts and approximate distinct buyers."""
    return sketches.groupBy(*group_cols).agg(
        count_or_zero(F.sum("orders")).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )


def approx_distinct_customers(
    spark: SparkSession, source_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per region and month, with subtotals and a grand total.

    Rolled-up columns are null. The sketches are published as `buyer_sketches` in `summary_dir`, so
    other totals can be computed without rescanning the orders.
    """
    summaries = Draft(spark, summary_dir or create_scratch_folder(spark, "summaries"))
    sketches = summaries.replace(
        "buyer_sketches", buyer_sketches(Source(spark, source_dir))
    )
    summaries.publish()
    estimates = combine_buyer_sketches(sketches, ["region_id", "month_start"])
    for group_cols in (["region_id"], ["month_start"], []):
        totals = combine_buyer_sketches(sketches, group_cols)
        estimates = estimates.unionByName(totals, allowMissingColumns=True)
    return estimates


def approx_value_decile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the decile boundaries of customer lifetime value without a global sort."""
    sales = open_star(spark, folder).takings()
    buyers = sales.groupBy("customer_id").agg(sum_tally().alias("revenue"))
    return _estimate_revenue_quantiles(buyers, [], range(10, 100, 10), "customers")


def approx_weekly_order_quantiles(
    spark: SparkSession, folder: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate weekly order value percentiles, to show the spread that the mean hides."""
    orders = open_star(spark, folder).orders()
    order_values = orders.select(
        week_start("order_date").alias("week_start"), tally_amount().alias("revenue")
    )
    return _estimate_revenue_quantiles(
        order_values, ["week_start"], percentiles, "orders"
    )


def approx_bestsellers(
    spark: SparkSession, folder: str, one_in: int = 500
) -> DataFrame:
    """Find products on at least 1 / `one_in` of all order lines, without shuffling the catalogue.

    One scan builds frequent-item sketches, which are merged in two stages. `approx_lines` never
    undercounts, so there are no false negatives, and overcounts by at most 1/7 of the threshold.
    """
    max_items_tracked = 20 * one_in
    merge_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        open_star(spark, folder)
        .items()
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        # Without a grouping key Spark would start a merge in empty partitions too, which fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_estimate({merge_expr}, {2 * one_in})").alias(
                "frequent"
            ),
            F.sum("lines").alias("all_lines"),
        )
        .select(F.inline("frequent").alias("product_id", "approx_lines"), "all_lines")
        .filter(F.col("approx_lines") * one_in >= F.col("all_lines"))
    )


def _estimate_revenue_quantiles(
    df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int], count_col: str
) -> DataFrame:
    fractions = [percentile / 100 for percentile in percentiles]
    stats = df.groupBy(*group_cols).agg(
        F.count("*").alias(count_col),
        F.min("revenue").alias("least"),
        F.max("revenue").alias("most"),
        F.percentile_approx("revenue", fractions, QUANTILE_ACCURACY).alias("values"),
    )
    estimates = F.map_from_arrays(F.lit(list(percentiles)), "values")
    # The sketch uses doubles, so rounding could push a very large amount outside the true range.
    clamped_value = F.greatest("least", F.least("most", "value"))
    return stats.select("*", F.explode(estimates).alias("percentile", "value")).select(
        *group_cols, "percentile", count_col, clamped_value.alias("approx_value")
    )
