"""Star schema queries for the dashboard's business questions, which `questions` describes.

Sales are pre-aggregated by dimension key before the dimension join, so a high-volume customer,
product or branch contributes only a few rows and does not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts, week_label
from tillhouse.functions.money import (
    tally_amount,
    safe_divide,
    partial_sum_tally,
    sum_amounts,
    sum_tally,
    with_tally,
)
from tillhouse.operators.complement import find_missing_pairs
from tillhouse.operators.ordered import ntile_from_rank, with_rank
from tillhouse.operators.selection import select_first_ntile
from tillhouse.operators.sizing import get_input_bytes
from tillhouse.operators.skew import salted_lookup_join
from tillhouse.plans.sales import aggregate_by_product_group
from tillhouse.plans.star import Star
from tillhouse.scratch import materialize

CATEGORY_MONTH = ["year", "month", "category_name"]
# Up to this input size, the shuffle is too small to justify a second scan of the sales.
SINGLE_READ_BYTES = 32 << 20


def aggregate_by_category_month(
    lines: DataFrame, products: DataFrame, on: str
) -> DataFrame:
    """Return `units_sold`, `total_revenue` and `lines` per calendar month and category name."""
    month_cols = calendar_parts("order_date", "year", "month")
    return aggregate_by_product_group(
        lines, products.select(on, "category_name"), *month_cols
    ).select(
        *CATEGORY_MONTH,
        F.col("units").alias("units_sold"),
        tally_amount().alias("total_revenue"),
        "lines",
    )


def monthly_category_sales(star: Star) -> DataFrame:
    monthly_sales = aggregate_by_category_month(
        star.lines(), star.dimension("product"), "product_key"
    )
    return monthly_sales.drop("lines").orderBy("category_name", "year", "month")


def selling_branches(star: Star) -> DataFrame:
    """Return the dimension row and `revenue` of each branch that has sales."""
    revenue = star.takings().groupBy("branch_key").agg(sum_tally().alias("revenue"))
    return revenue.join(star.dimension("branch"), "branch_key")


def branch_revenue(star: Star) -> DataFrame:
    branches = selling_branches(star).select("branch_id", "region_name", "revenue")
    return branches.orderBy(F.desc("revenue"), "branch_id")


def region_revenue(star: Star) -> DataFrame:
    regions = (
        selling_branches(star)
        .groupBy("region_name")
        .agg(sum_amounts("revenue").alias("revenue"))
    )
    return regions.orderBy(F.desc("revenue"), "region_name")


def rank_customers(star: Star, *extra_cols: str) -> DataFrame:
    """Return known buyers with `extra_cols`, `total_purchase`, `rank` (ties by id) and `decile`."""
    spend = (
        star.takings().groupBy("customer_key").agg(sum_tally().alias("total_purchase"))
    )
    customers = star.dimension("customer").select(
        "customer_key", "customer_id", *extra_cols
    )
    buyers = spend.join(customers, "customer_key")
    ranked = with_rank(buyers, [F.desc("total_purchase"), "customer_id"])
    return ranked.withColumn("decile", ntile_from_rank(10))


def top_decile_categories(star: Star) -> DataFrame:
    is_small_input = get_input_bytes(star.lines()) <= SINGLE_READ_BYTES
    sums = (
        _top_decile_sums_single_scan(star)
        if is_small_input
        else _top_decile_sums_two_scans(star)
    )
    return (
        sums.filter(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(sum_tally().alias("total_revenue"), F.sum("units").alias("total_units"))
        # With one row per category, the sort does not need range partitioning.
        .coalesce(1)
        .orderBy(F.desc("total_revenue"), "category_name")
    )


def _top_decile_sums_single_scan(star: Star) -> DataFrame:
    """Sum top-decile sales in one scan, collecting each buyer's category totals into an array."""
    categories = star.dimension("product").select("product_key", "category_name")
    spend = aggregate_by_product_group(
        star.lines(), categories, "customer_key", how="left"
    )
    category_totals = F.collect_list(F.struct("category_name", "units", "tally")).alias(
        "categories"
    )
    return _get_top_decile_buyers(star, spend, category_totals).select(
        F.inline("categories")
    )


def _top_decile_sums_two_scans(star: Star) -> DataFrame:
    """Sum top-decile sales in two scans, to avoid shuffling a row per customer and product."""
    categories = star.dimension("product").select("product_key", "category_name")
    # A bitmap with 64 keys per word keeps the top decile of millions of customers broadcastable.
    word_index = F.shiftright("customer_key", 6).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(customer_key & 63))")
    bitmap = (
        _get_top_decile_buyers(star, star.takings())
        .groupBy(word_index)
        .agg(F.bit_or(bit_mask).alias("bits"))
    )
    lines = star.lines().select(
        word_index, "customer_key", "product_key", "quantity", "unit_price"
    )
    joined = salted_lookup_join(
        lines, materialize(bitmap), ["word"], lines, how="inner"
    )
    top_decile_lines = joined.filter(F.col("bits").bitwiseAND(bit_mask) != 0)
    return aggregate_by_product_group(with_tally(top_decile_lines), categories)


def _get_top_decile_buyers(
    star: Star, sales: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the top decile by spend of the known buyers in `sales`, with `extra_aggs`."""
    buyers = materialize(
        sales.groupBy("customer_key")
        .agg(sum_tally().alias("total_purchase"), *extra_aggs)
        .join(
            star.dimension("customer").select("customer_key", "customer_id"),
            "customer_key",
        )
    )
    return select_first_ntile(
        buyers, [-F.col("total_purchase"), F.col("customer_id")], tiles=10
    )


def weekly_order_value(star: Star) -> DataFrame:
    avg_order_value = safe_divide(sum_tally(), F.count_distinct("order_id"))
    return (
        star.takings()
        .groupBy(calendar_parts("order_date", "year", "week"))
        .agg(avg_order_value.alias("avg_order_value"))
        .select(
            "year",
            "week",
            week_label(F.col("year"), F.col("week")).alias("period"),
            "avg_order_value",
        )
        .orderBy("year", "week")
    )


def unsold_pairs(
    star: Star, branch_id: int | None = None, current_only: bool = False
) -> DataFrame:
    products = star.current("product") if current_only else star.dimension("product")
    branches = star.dimension("branch").select("branch_key", "branch_id", "region_name")
    lines = star.lines()
    if branch_id is not None:
        branch_filter = F.col("branch_id") == branch_id
        branches = branches.filter(branch_filter)
        lines = lines.filter(branch_filter)
    products = products.select(
        "product_key", "product_id", F.col("name").alias("product_name")
    )
    product_join_key = "product_id" if current_only else "product_key"
    unsold = find_missing_pairs(
        products, product_join_key, branches, "branch_key", lines
    )
    return unsold.select(*products.columns, *branches.columns)


def aggregate_by_rep_quarter(star: Star) -> DataFrame:
    """Return `revenue` per rep and quarter, grouping sales with no known rep under a null rep."""
    partial_sums = (
        star.takings()
        .groupBy("employee_key", *calendar_parts("order_date", "year", "quarter"))
        .agg(partial_sum_tally())
    )
    return (
        partial_sums.join(star.dimension("employee"), "employee_key", "left")
        .groupBy("employee_id", "first_name", "last_name", "year", "quarter")
        .agg(sum_tally().alias("revenue"))
    )


def quarterly_rep_revenue(star: Star) -> DataFrame:
    return aggregate_by_rep_quarter(star).orderBy(
        F.asc_nulls_last("employee_id"), F.desc("year"), "quarter"
    )
