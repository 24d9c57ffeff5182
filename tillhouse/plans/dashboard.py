"""Results formatted for dashboard pages: pivots, labels, filter options and summary metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, quarter_label
from tillhouse.functions.rules import count_or_zero
from tillhouse.operators.ordered import with_rank
from tillhouse.operators.references import filter_by_foreign_key
from tillhouse.plans import answers
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize

# Categories shown in the trend chart.
CHART_CATEGORIES = (
    "Audio",
    "Books",
    "Camping",
    "Crafts",
    "Cycling",
    "Festive",
    "Garden",
    "Lighting",
    "Linen",
    "Stationery",
    "Teas",
    "Tools",
)


def category_revenue_pivot(
    spark: SparkSession,
    folder: str,
    categories: Sequence[str] | None = CHART_CATEGORIES,
) -> DataFrame:
    """Pivot monthly revenue into one column per category, with null for months without sales.

    Columns use the lower-case category name, with a numeric suffix on collision. If `categories`
    is None or empty, all categories with sales are included.
    """
    star = open_star(spark, folder)
    monthly_sales = answers.aggregate_by_category_month(
        star.lines(), star.dimension("product"), "product_key"
    )
    if not categories:
        monthly_sales = materialize(monthly_sales)
        categories = _collect_sold_categories(monthly_sales)
    period = month_label(F.col("year"), F.col("month")).alias("period")
    grouped = monthly_sales.groupBy(period).pivot("category_name", list(categories))
    pivot = grouped.agg(F.max("total_revenue"))
    return pivot.toDF(*_make_unique_names(["period", *categories])).orderBy("period")


def unsold_counts_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's unsold product count and list position, with the all-branch total.

    Counts are the catalogue size minus the products sold, which avoids building the unsold pairs.
    """
    star = open_star(spark, folder)
    products = star.dimension("product")
    sold_pairs = star.lines().select("product_key", "branch_key").distinct()
    sold_counts = (
        filter_by_foreign_key(sold_pairs, products, "product_key")
        .groupBy("branch_key")
        .count()
    )
    catalogue_size = products.agg(F.count("*")).scalar()
    unsold_counts = (
        star.dimension("branch")
        .join(sold_counts, "branch_key", "left")
        .select(
            "branch_id",
            (catalogue_size - count_or_zero("count")).alias("unsold_products"),
        )
        .filter(F.col("unsold_products") > 0)
    )
    ranked = with_rank(unsold_counts, ["branch_id"])
    return ranked.select(
        "branch_id",
        F.col("rank").cast("int").alias("list_position"),
        "unsold_products",
        ranked.agg(F.sum("unsold_products")).scalar().alias("all_unsold_pairs"),
    )


def rep_quarter_series(
    spark: SparkSession, folder: str, rep: str | None = None
) -> DataFrame:
    """Return quarterly revenue per known rep, with their full name and its sorted list position.

    `rep` filters to employees with that full name without changing their list position.
    """
    series = materialize(
        answers.aggregate_by_rep_quarter(open_star(spark, folder))
        .filter(F.col("employee_id").isNotNull())
        .withColumn("rep", F.concat("first_name", F.lit(" "), "last_name"))
    )
    ranked_names = with_rank(series.select("rep").distinct(), ["rep"])
    if rep is not None:
        ranked_names = ranked_names.filter(F.col("rep") == rep)
    return series.join(ranked_names, "rep").select(
        "employee_id",
        quarter_label(F.col("year"), F.col("quarter")).alias("period"),
        "rep",
        F.col("rank").cast("int").alias("list_position"),
        "revenue",
    )


def warehouse_at_a_glance(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of summary counts, with the first and last sale dates."""
    star = open_star(spark, folder)
    order_stats = star.orders().agg(
        F.count("*").alias("orders"),
        count_or_zero(F.sum("lines")).alias("order_lines"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return order_stats.select(
        "orders",
        "order_lines",
        star.known("product").agg(F.count("*")).scalar().alias("products"),
        star.known("branch").agg(F.count("*")).scalar().alias("branches"),
        "first_date",
        "last_date",
    )


def _collect_sold_categories(monthly_sales: DataFrame) -> list[str]:
    max_values = int(monthly_sales.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = monthly_sales.select("category_name").distinct().take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"more than {max_values} categories have sales; name the ones to show"
        )
    return sorted(name for (name,) in rows)


def _make_unique_names(labels: Sequence[str]) -> list[str]:
    names: list[str] = []
    for label in labels:
        name, suffix = label.lower(), 1
        while name in names:
            suffix += 1
            name = f"{label.lower()}_{suffix}"
        names.append(name)
    return names
