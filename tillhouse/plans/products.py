"""Product revenue contribution and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, amount_or_zero, sum_amounts, sum_tally
from tillhouse.functions.rules import first_matching_label
from tillhouse.operators.ordered import with_preceding_aggregates
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of all
# higher-ranked products.
CLASS_PERCENTAGES = {"A": 80, "B": 95}


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and assign class A (first 80% of revenue), B (up to 95%) or C."""
    star = open_star(spark, folder)
    revenue_df = star.lines().groupBy("product_id").agg(sum_tally().alias("revenue"))
    products_df = materialize(
        star.known("product")
        .join(revenue_df, "product_id", "left")
        .select("product_id", amount_or_zero("revenue").alias("revenue"))
    )
    ranked_df = with_preceding_aggregates(
        products_df,
        by=[],
        order=[F.desc("revenue"), "product_id"],
        sums={"better_products": F.lit(1), "better_revenue": F.col("revenue")},
    ).withColumn("all_revenue", products_df.agg(sum_amounts("revenue")).scalar())
    preceding_revenue = F.col("better_revenue")
    class_conditions = {
        name: preceding_revenue * 100 < F.col("all_revenue") * percentage
        for name, percentage in CLASS_PERCENTAGES.items()
    }
    return ranked_df.select(
        "product_id",
        "revenue",
        (F.col("better_products") + 1).alias("revenue_rank"),
        (preceding_revenue + F.col("revenue"))
        .cast(TOTAL_TYPE)
        .alias("cumulative_revenue"),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )


def product_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Derive price history from sales by grouping consecutive selling days with the same price.

    The daily price is the mode of that day's line prices, with ties going to the higher price.
    The windows run over one row per product and day, so window partition size is bounded by the
    number of days rather than by sales volume.
    """
    daily_prices_df = (
        open_star(spark, folder)
        .lines()
        .groupBy("product_id", "order_date", "unit_price")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .groupBy("product_id", "order_date")
        .agg(
            F.max(F.struct("lines", "unit_price"))["unit_price"].alias("unit_price"),
            F.sum("units").alias("units"),
        )
    )
    window = Window.partitionBy("product_id").orderBy("order_date")
    return (
        daily_prices_df.withColumn(
            "repriced", F.col("unit_price") != F.lag("unit_price").over(window)
        )
        .withColumn("period", F.count_if("repriced").over(window))
        .groupBy("product_id", "period")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            F.max("unit_price").alias("unit_price"),
            F.count("*").alias("selling_days"),
            F.sum("units").alias("units"),
        )
        .drop("period")
    )
