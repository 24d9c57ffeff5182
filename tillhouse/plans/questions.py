"""Business queries for the dashboard.

`folder` contains either a loaded warehouse or the source tables. Both give the same results as
long as every foreign key in the source resolves and no product was reclassified after the load.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.plans import answers
from tillhouse.plans.star import open_star


def category_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return units and revenue per category and calendar month, for trend analysis."""
    return answers.monthly_category_sales(open_star(spark, folder))


def revenue_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per branch with sales, highest first, attributed to the order's branch."""
    return answers.branch_revenue(open_star(spark, folder))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return total branch revenue per region, highest first."""
    return answers.region_revenue(open_star(spark, folder))


def branches_above_region_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return branches whose revenue exceeds the regional average among branches with sales."""
    window = Window.partitionBy("region_id")
    region_total = F.col("region_total")
    branch_count = F.col("sellers")
    return (
        answers.selling_branches(open_star(spark, folder))
        .withColumns(
            {
                "region_total": F.sum("revenue").over(window),
                "sellers": F.count("*").over(window),
            }
        )
        # Compare as decimals so that rounding never includes a branch exactly at the average.
        .filter(F.col("revenue") * branch_count > region_total)
        .select(
            "branch_id",
            "city",
            "region_name",
            "revenue",
            safe_divide(region_total, branch_count).alias("region_average"),
        )
    )


def customer_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lifetime value and decile (1 is highest) of each known customer with purchases."""
    ranked_df = answers.rank_customers(
        open_star(spark, folder), "first_name", "last_name"
    )
    return ranked_df.select(
        "customer_id", "first_name", "last_name", "total_purchase", "decile"
    )


def top_decile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10% of purchasing customers by total spend, with their rank."""
    ranked_df = answers.rank_customers(
        open_star(spark, folder), "first_name", "last_name"
    )
    return ranked_df.filter(F.col("decile") == 1).select(
        "customer_id",
        "first_name",
        "last_name",
        "total_purchase",
        F.col("rank").alias("value_rank"),
    )


def top_decile_customer_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend per category for the top 10% of purchasing customers by total spend."""
    return answers.top_decile_categories(open_star(spark, folder))


def weekly_avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average order value per calendar year and ISO week number.

    As in dim_time, the week is paired with each date's calendar year rather than its ISO year:
    2023-01-01 is in week 52 of 2023. `weekly_order_value_trend` uses whole weeks instead.
    """
    return answers.weekly_order_value(open_star(spark, folder))


def unsold_products_by_branch(
    spark: SparkSession,
    folder: str,
    branch_id: int | None = None,
    current_only: bool = False,
) -> DataFrame:
    """Return product-branch pairs with no sales, optionally filtered to `branch_id`.

    In a warehouse, each product version is evaluated separately, so a reclassified product is
    initially unsold in every branch. `current_only` returns only current versions and attributes
    the sales of earlier versions to them.
    """
    return answers.unsold_pairs(open_star(spark, folder), branch_id, current_only)


def rep_performance_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per rep and quarter. Sales without a known rep share one row per quarter."""
    return answers.quarterly_rep_revenue(open_star(spark, folder))
