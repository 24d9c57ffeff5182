"""Estimate demand for products at branches that have never sold them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.complement import find_missing_pairs
from tillhouse.operators.references import filter_by_foreign_key
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize

FITTING_PASSES = 3

# Prior weight, in units, that shrinks low-volume estimates towards the broader average.
PRIOR_UNITS = 10.0
# Pseudo-count used for zero sales, as under the Jeffreys prior for a Poisson rate.
UNSEEN_UNITS = 0.5

_BRANCH_CATEGORY_KEY = ["branch_id", "category_id"]


def unsold_pair_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unit demand for each product and branch pair with no sales.

    Estimates cover the full date range of the data and show which assortment gaps to fill.
    """
    star = open_star(spark, folder)
    units = F.sum("quantity").alias("units")
    sales = star.lines().groupBy("product_id", "branch_id").agg(units)
    return predict_unsold_units(sales, star.known("product"), star.known("branch"))


def predict_unsold_units(
    sales: DataFrame, products: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return `predicted_units` for each product and branch pair missing from `sales`.

    Units are modelled as a product factor (`appeal`) times a branch-category factor (`pull`). The
    factors are fitted alternately to the observed pairs, as in a Poisson model. A branch with no
    sales gets an average factor.

    A product with no sales is assumed to have been available in every branch that sells its
    category. Its factor is half a unit divided by that total exposure, which ranks it below any
    product that sold a single unit.
    """
    products = products.select("product_id", "category_id")
    branches = branches.select("branch_id")
    sales = filter_by_foreign_key(sales, branches, "branch_id").join(
        products, "product_id"
    )
    sales = materialize(sales.withColumn("units", F.greatest("units", F.lit(0))))
    sales_with_factors = sales.withColumn("pull", F.lit(1.0))
    for _ in range(FITTING_PASSES):
        product_factors = _fit_product_factors(sales_with_factors)
        branch_category_factors = materialize(
            _fit_branch_category_factors(sales.join(product_factors, "product_id"))
        )
        sales_with_factors = sales.join(branch_category_factors, _BRANCH_CATEGORY_KEY)
    exposure = branch_category_factors.groupBy("category_id").agg(
        F.sum("pull").alias("exposure")
    )
    max_exposure = exposure.agg(F.max("exposure")).scalar()
    cold_start_factor = UNSEEN_UNITS / F.coalesce("exposure", max_exposure, F.lit(1.0))
    catalogue = (
        products.join(_fit_product_factors(sales_with_factors), "product_id", "left")
        .join(exposure, "category_id", "left")
        .select(
            *products.columns, F.coalesce("appeal", cold_start_factor).alias("appeal")
        )
    )
    branch_factors = branch_category_factors.groupBy("branch_id").agg(
        F.max("branch_pull").alias("branch_pull")
    )
    branches = branches.join(branch_factors, "branch_id", "left")
    units = F.col("appeal") * F.coalesce("pull", "branch_pull", F.lit(1.0))
    return (
        find_missing_pairs(catalogue, "product_id", branches, "branch_id", sales)
        .join(branch_category_factors.drop("branch_pull"), _BRANCH_CATEGORY_KEY, "left")
        .select("product_id", "branch_id", units.alias("predicted_units"))
    )


def _fit_product_factors(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(
        (F.sum("units") / F.sum("pull")).alias("appeal")
    )


def _fit_branch_category_factors(sales: DataFrame) -> DataFrame:
    window = Window.partitionBy("branch_id")
    units, expected = F.col("units"), F.col("appeal")
    branch_units = F.sum(units).over(window)
    branch_expected = F.sum(expected).over(window)
    branch_factor = (branch_units + PRIOR_UNITS) / (branch_expected + PRIOR_UNITS)
    return (
        sales.groupBy(_BRANCH_CATEGORY_KEY)
        .agg(F.sum(units).alias("units"), F.sum(expected).alias("appeal"))
        .select(
            *_BRANCH_CATEGORY_KEY,
            branch_factor.alias("branch_pull"),
            ((units + PRIOR_UNITS * branch_factor) / (expected + PRIOR_UNITS)).alias(
                "pull"
            ),
        )
    )
