"""Derive SCD2 product versions from the update feed and measure their effect on sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import partial_sum_tally, sum_tally
from tillhouse.functions.rules import count_or_zero
from tillhouse.intake.products import (
    PRODUCT_FIELDS,
    get_timestamped_incoming_lines,
    merge_updates,
    get_valid_updates,
)
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.conflicts import first_per_key
from tillhouse.operators.keys import get_max_key, fill_missing_keys
from tillhouse.operators.references import filter_by_foreign_key
from tillhouse.plans.sales import sale_lines
from tillhouse.plans.star import get_dimension_members
from tillhouse.scratch import materialize
from tillhouse.sources.source import Source
from tillhouse.warehouse.dimensions import (
    LOAD_DATE,
    as_current_versions,
    ensure_dimension,
    open_warehouse,
)
from tillhouse.warehouse.history import PRODUCT_TABLE


def replay_product_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Backfill and publish the product dimension as if merged daily since `load_date`.

    Existing versions keep their surrogate keys, so fact table references stay valid. If an existing
    version is missing from the replayed history, nothing is published.
    """
    source = Source(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    existing_versions = ensure_dimension(warehouse, source, PRODUCT_TABLE, load_date)
    version_key = ["product_id", "valid_from", "category_id"]
    first_versions = first_per_key(existing_versions, ["product_id"], ["product_key"])
    versions = (
        build_daily_versions(first_versions, get_valid_updates(source), load_date)
        .join(source.categories, "category_id")
        .join(
            existing_versions.select(*version_key, "product_key"), version_key, "left"
        )
    )
    max_key = get_max_key(existing_versions, "product_key")
    keyed_versions = fill_missing_keys(versions, "product_key", version_key, max_key)
    history = warehouse.replace(
        PRODUCT_TABLE, keyed_versions.select(existing_versions.columns)
    )
    missing_versions = existing_versions.join(history, "product_key", "left_anti")
    if (
        invalid_row := find_invalid_versions(history)
        .unionByName(missing_versions)
        .first()
    ):
        raise ValueError(
            f"the replay does not fit the history of product {invalid_row.product_id}"
        )
    warehouse.publish()
    return history.drop("product_key", "category_name")


def join_lines_to_product_versions(
    spark: SparkSession, source_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Join each incoming line to the daily product version valid as of its order date.

    Orders placed before `load_date` use the first version.
    """
    source = Source(spark, source_dir)
    order_date = F.col("order_timestamp").cast("date")
    lines = get_timestamped_incoming_lines(source).select(
        "line_id",
        "product_id",
        order_date.alias("order_date"),
        F.greatest(order_date, F.lit(load_date)).alias("as_of"),
    )
    first_versions = as_current_versions(
        get_dimension_members(source, "product"), load_date
    )
    joined_df = as_of_join(
        lines,
        build_daily_versions(first_versions, get_valid_updates(source), load_date),
        on="product_id",
        row_order=("as_of", "line_id"),
        change_order=("valid_from", "product_id"),
        values=["category_id", "valid_from"],
    )
    return joined_df.dropna(subset="valid_from").drop("as_of")


def restate_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales by each product's initial and current category."""
    source = Source(spark, source_dir)
    return (
        sale_lines(source)
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("units"), partial_sum_tally())
        .join(_get_initial_and_current_categories(source), "product_id")
        .groupBy("year", "loaded_category_id", "current_category_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("units").alias("units"),
            sum_tally().alias("revenue"),
        )
    )


def count_unsold_versions_after_merge(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Measure how much an SCD2 merge would inflate each branch's unsold product count.

    Sales still reference the first versions, so every new version appears unsold. `unsold_versions`
    counts all versions without sales, `unsold_current_versions` only the current ones, and
    `unsold_products` the products the branch has never sold.
    """
    source = Source(spark, source_dir)
    is_reclassified = F.col("loaded_category_id") != F.col("current_category_id")
    products = materialize(
        _get_initial_and_current_categories(source).select(
            "product_id", is_reclassified.alias("moved")
        )
    )
    product_count, reclassified_count = products.agg(
        F.count("*"), F.count_if("moved")
    ).first()
    sold_counts = (
        sale_lines(source)
        .select("product_id", "branch_id")
        .distinct()
        .join(products, "product_id")
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("sold"),
            F.count_if(~F.col("moved")).alias("sold_current"),
        )
    )
    unsold_products = product_count - count_or_zero("sold")
    return source.branches.join(sold_counts, "branch_id", "left").select(
        "branch_id",
        (unsold_products + reclassified_count).alias("unsold_versions"),
        (product_count - count_or_zero("sold_current")).alias(
            "unsold_current_versions"
        ),
        unsold_products.alias("unsold_products"),
    )


def build_daily_versions(
    first_versions: DataFrame, updates: DataFrame, load_date: date
) -> DataFrame:
    """Build, in a single pass, the versions that daily SCD2 merges would produce.

    Each merge includes only updates from earlier days. Updates are first collapsed to one row per
    product and day, so window size is bounded by the number of days regardless of update volume.
    """
    merge_date = F.date_add(
        F.greatest(F.col("changed_at").cast("date"), F.lit(load_date)), 1
    )
    columns = ["product_id", *PRODUCT_FIELDS, "valid_from"]
    daily_updates = (
        merge_updates(
            updates.withColumn("valid_from", merge_date), ["product_id", "valid_from"]
        )
        .join(
            first_versions.select("product_id", F.col("valid_from").alias("since")),
            "product_id",
        )
        .filter(F.col("valid_from") > F.col("since"))
    )
    version_window = Window.partitionBy("product_id").orderBy("valid_from")
    category = F.col("category_id")
    return (
        first_versions.select(columns)
        .unionByName(daily_updates.select(columns))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(version_window)
                for name in PRODUCT_FIELDS
            }
        )
        .withColumn(
            "starts_version", ~category.eqNullSafe(F.lag(category).over(version_window))
        )
        .filter("starts_version")
        .drop("starts_version")
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def find_invalid_versions(history: DataFrame) -> DataFrame:
    """Return versions where `valid_to` is not the next `valid_from` or `is_current` is wrong."""
    version_window = Window.partitionBy("product_id").orderBy(
        "valid_from", "product_key"
    )
    next_start = F.lead("valid_from").over(version_window)
    is_last = next_start.isNull()
    is_valid = F.col("valid_to").eqNullSafe(next_start) & F.col(
        "is_current"
    ).eqNullSafe(is_last)
    return history.withColumn("sound", is_valid).filter(~F.col("sound")).drop("sound")


def _get_initial_and_current_categories(source: Source) -> DataFrame:
    initial_categories = filter_by_foreign_key(
        source.products, source.categories, "category_id"
    ).select("product_id", F.col("category_id").alias("loaded_category_id"))
    current_category = F.coalesce("category_id", "loaded_category_id").alias(
        "current_category_id"
    )
    merged_updates = merge_updates(get_valid_updates(source), ["product_id"])
    return initial_categories.join(merged_updates, "product_id", "left").select(
        *initial_categories.columns, current_category
    )
