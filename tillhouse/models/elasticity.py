"""Price elasticity of demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize


def category_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price paid / list price) per category.

    The slope is the `elasticity`, which is null if the category has only one price ratio. A list
    price is a constant offset within a product, so order lines are aggregated to per-product
    moments before the catalogue join. Category (co)variance is the sum of the within-product and
    between-product components.
    """
    star = open_star(spark, folder)
    moments = materialize(_compute_price_moments(star.items(), star.known("product")))
    weight = F.col("lines")
    category_means = moments.groupBy("category_id").agg(
        *[
            (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(f"centre_{axis}")
            for axis in "xy"
        ]
    )
    x, y = (F.col(axis) - F.col(f"centre_{axis}") for axis in "xy")
    slope = F.when(
        F.min("lowest_ratio") < F.max("highest_ratio"),
        safe_divide(
            F.sum(weight * (F.col("xy") + x * y)), F.sum(weight * (F.col("xx") + x * x))
        ),
    )
    return (
        moments.join(materialize(category_means), "category_id")
        .groupBy("category_id")
        .agg(
            F.sum(weight).alias("lines"),
            (F.max("centre_y") - slope * F.max("centre_x")).alias("intercept"),
            slope.alias("elasticity"),
        )
    )


def _compute_price_moments(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute per-product means and (co)variance of x = ln(price ratio) and y = ln(quantity)."""
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")

    def divide_by_list_price(price_column: str) -> Column:
        # Whole cents are exact in a double, so equal ratios give identical quotients.
        return safe_divide(F.col(price_column) * 100, F.col("price") * 100)

    return (
        items.filter("quantity > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.avg(log_price).alias("paid"),
            F.avg(log_quantity).alias("y"),
            F.var_pop(log_price).alias("xx"),
            F.covar_pop(log_price, log_quantity).alias("xy"),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
        )
        .join(products.select("product_id", "category_id", "price"), "product_id")
        .filter("price > 0")
        .withColumns(
            {
                "x": F.col("paid") - F.log("price"),
                "lowest_ratio": divide_by_list_price("lowest"),
                "highest_ratio": divide_by_list_price("highest"),
            }
        )
    )
