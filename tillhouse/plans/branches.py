"""Branch-level queries: staff rosters, rep rankings, top products and assortment gaps.

The top-k queries filter on `row_number`, which Spark optimizes into a per-task top-k before the
shuffle, so no single task receives a branch's whole catalogue.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.money import safe_divide, partial_sum_tally, sum_tally
from tillhouse.operators.references import nullify_orphan_keys
from tillhouse.plans.star import open_star
from tillhouse.sources.source import Source

_BRANCH_QUARTER = ["branch_id", "year", "quarter"]


def branch_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each branch's headcount and sorted employee ids. Unassigned staff share one row."""
    employee_ids = F.sort_array(F.collect_list("employee_id")).cast("array<string>")
    return (
        Source(spark, source_dir)
        .employees.groupBy("branch_id")
        .agg(
            F.count("*").alias("headcount"),
            F.array_join(employee_ids, ",").alias("employee_ids"),
        )
    )


def rep_rank_in_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rep's revenue rank and share per selling branch and quarter. Ties share a rank."""
    star = open_star(spark, folder)
    partial_sums = (
        star.takings()
        .groupBy(
            "branch_id", *calendar_parts("order_date", "year", "quarter"), "employee_id"
        )
        .agg(partial_sum_tally())
    )
    # Unknown reps are grouped into one row, which counts towards the branch total and ranks last.
    rep_revenue = (
        nullify_orphan_keys(partial_sums, star.known("employee"), "employee_id")
        .groupBy(*_BRANCH_QUARTER, "employee_id")
        .agg(sum_tally().alias("revenue"))
    )
    branch_window = Window.partitionBy(_BRANCH_QUARTER)
    is_unknown_rep = F.col("employee_id").isNull()
    return rep_revenue.withColumns(
        {
            "revenue_rank": F.rank().over(
                branch_window.orderBy(is_unknown_rep, F.desc("revenue"))
            ),
            "branch_share": safe_divide(
                F.col("revenue"), F.sum("revenue").over(branch_window)
            ),
        }
    ).filter(~is_unknown_rep)


def top_products_per_branch(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the `top` products by revenue for each branch and quarter."""
    star = open_star(spark, folder)
    rank_window = Window.partitionBy(_BRANCH_QUARTER).orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        star.lines()
        .groupBy(
            "branch_id", *calendar_parts("order_date", "year", "quarter"), "product_id"
        )
        .agg(F.sum("quantity").alias("units"), sum_tally().alias("revenue"))
        .join(star.known("product"), "product_id")
        .select(
            *_BRANCH_QUARTER,
            F.row_number().over(rank_window).alias("revenue_rank"),
            "product_id",
            F.col("name").alias("product_name"),
            "units",
            "revenue",
        )
        .filter(F.col("revenue_rank") <= top)
    )


def assortment_gaps(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the `top` products by regional revenue among those each branch has never sold."""
    star = open_star(spark, folder)
    branches = star.known("branch")
    # Both collected arrays are bounded by the number of branches in one region.
    regions = branches.groupBy("region_id").agg(
        F.collect_list("branch_id").alias("members")
    )
    regional_sales = (
        star.lines()
        .groupBy("product_id", "branch_id")
        .agg(partial_sum_tally())
        .join(branches, "branch_id")
        .groupBy("product_id", "region_id")
        .agg(
            sum_tally().alias("region_revenue"),
            F.collect_list("branch_id").alias("sellers"),
        )
    )
    rank_window = Window.partitionBy("branch_id").orderBy(
        F.desc("region_revenue"), "product_id"
    )
    return (
        regional_sales.join(regions, "region_id")
        .withColumn("selling_branches", F.size("sellers").cast("bigint"))
        .withColumn("branch_id", F.explode(F.array_except("members", "sellers")))
        .select(
            "branch_id",
            "product_id",
            F.row_number().over(rank_window).alias("gap_rank"),
            "region_revenue",
            "selling_branches",
        )
        .filter(F.col("gap_rank") <= top)
    )
