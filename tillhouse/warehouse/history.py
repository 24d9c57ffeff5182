"""Maintain slowly changing dimension (SCD) Type 2 history for product categories.

A category change expires the product's current version and inserts a new one with the name and
price at that time. Other changes and new products do not create a version. The fact table is
never modified, so past sales keep the category they were loaded with.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import first_matching_label
from tillhouse.intake.products import (
    PRODUCT_FIELDS,
    apply_product_updates,
    get_valid_updates,
)
from tillhouse.operators.keys import get_max_key, with_surrogate_keys
from tillhouse.operators.references import known, lookup_parents
from tillhouse.plans.sales import with_category
from tillhouse.scratch import materialize
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.dimensions import (
    as_current_versions,
    ensure_dimension,
    open_warehouse,
)

log = logging.getLogger(__name__)

PRODUCT_TABLE = "dim_product"

# Date of the first quarterly merge after the initial load.
MERGE_DATE = date(2025, 4, 1)


class CategoryChange(NamedTuple):
    product_id: int
    old_category_id: int
    new_category_id: int


def product_scd2_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    merge_date: date = MERGE_DATE,
    changed_before: date | None = None,
) -> DataFrame:
    """Merge the updated source products into the stored dimension, and return all its versions.

    An empty dimension is loaded first. Updates on or after `changed_before` are ignored. The
    number of reclassified products is logged and published in the `last_product_merge` metadata.
    """
    source = Source(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    ensure_dimension(warehouse, source, PRODUCT_TABLE)
    write_scd2_merge(warehouse, updated_catalogue(source, changed_before), merge_date)
    warehouse.publish()
    return warehouse.read(PRODUCT_TABLE)


def product_change_detection(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview a merge: list 'reclassified' products and the 'new' and 'untracked' ones it skips.

    Compares the updated source with the dimension in `warehouse_dir`, or with an initial load if
    no directory is given.
    """
    source = Source(spark, source_dir)
    if warehouse_dir is None:
        current_versions = with_category(source.products, source.categories)
    else:
        current_versions = (
            Snapshot(spark, warehouse_dir).read(PRODUCT_TABLE).filter("is_current")
        )
    old_values = current_versions.select(
        "product_id", F.struct(*PRODUCT_FIELDS).alias("old")
    )
    has_changed = {
        field: F.col(field) != F.col("old")[field] for field in PRODUCT_FIELDS
    }
    change_type = first_matching_label(
        {
            "new": F.col("old").isNull(),
            "reclassified": has_changed["category_id"],
            "untracked": has_changed["name"] | has_changed["price"],
        }
    )
    return (
        apply_product_updates(source, get_valid_updates(source), add_new=True)
        .join(old_values, "product_id", "left")
        .select(
            "product_id",
            change_type.alias("change"),
            F.col("old.category_id").alias("old_category_id"),
            F.col("category_id").alias("new_category_id"),
            F.col("old.price").alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .dropna(subset="change")
    )


def updated_catalogue(source: Source, changed_before: date | None = None) -> DataFrame:
    """Return the source products with valid updates applied and the category name added."""
    products = apply_product_updates(source, get_valid_updates(source, changed_before))
    return with_category(products, source.categories)


def write_scd2_merge(warehouse: Draft, catalogue: DataFrame, merge_date: date) -> None:
    """Write the merged dimension without publishing it.

    Expired and new versions are derived from the same snapshot of the dimension and written as
    one table, so both changes are applied atomically.
    """
    existing_versions = warehouse.read(PRODUCT_TABLE)
    current_versions = existing_versions.filter("is_current").select(
        "product_id",
        F.col("category_id").alias("old_category_id"),
        F.col("valid_from").alias("old_valid_from"),
    )
    reclassified = catalogue.join(current_versions, "product_id").filter(
        "category_id != old_category_id"
    )
    max_key = get_max_key(existing_versions, "product_key")
    new_versions = materialize(
        with_surrogate_keys(
            as_current_versions(reclassified, merge_date),
            "product_key",
            ["product_id"],
            max_key,
        )
    )
    change_count, max_valid_from = new_versions.agg(
        F.count("*"), F.max("old_valid_from")
    ).first()
    if change_count:
        if merge_date < max_valid_from:
            raise ValueError(
                f"cannot merge on {merge_date}: a version starts on {max_valid_from}"
            )
        updated_history = _expire_versions(existing_versions, new_versions, merge_date)
        warehouse.replace(
            PRODUCT_TABLE,
            updated_history.unionByName(new_versions.select(existing_versions.columns)),
        )
    warehouse.notes["last_product_merge"] = {
        "date": merge_date.isoformat(),
        "reclassified": change_count,
    }
    log.info("merge of %s reclassifies %d products", merge_date, change_count)


def reclassify_product(
    working_copy: WorkingCopy,
    warehouse: Draft,
    merge_date: date,
    product_id: int | None = None,
    category_id: int | None = None,
) -> CategoryChange | None:
    """Publish a product's category change in the source, then merge and publish the dimension.

    Defaults to the lowest product ID and the lowest category ID other than its current one.
    Returns the change, or None if there is no matching product or no different matching category.
    """
    ensure_dimension(warehouse, working_copy, PRODUCT_TABLE)
    change = _choose_category_change(working_copy, product_id, category_id)
    if change is not None:
        new_category = F.when(
            F.col("product_id") == change.product_id, change.new_category_id
        )
        updated_products = working_copy.products.withColumn(
            "category_id", F.coalesce(new_category, "category_id")
        )
        working_copy.store.replace("retail_products", updated_products)
        working_copy.store.notes["last_reclassification"] = change._asdict()
        log.info("product %d moves from category %d to %d", *change)
    working_copy.store.publish()
    write_scd2_merge(
        warehouse,
        with_category(working_copy.products, working_copy.categories),
        merge_date,
    )
    warehouse.publish()
    return change


def _choose_category_change(
    source: Source, product_id: int | None, category_id: int | None
) -> CategoryChange | None:
    products = source.products
    categories = source.categories
    if product_id is not None:
        products = products.filter(F.col("product_id") == product_id)
    if category_id is not None:
        categories = categories.filter(F.col("category_id") == category_id)
    product = products.select("product_id", "category_id").orderBy("product_id").first()
    if product is None:
        return None
    other_categories = categories.filter(F.col("category_id") != product.category_id)
    new_category_id = other_categories.agg(F.min("category_id")).first()[0]
    return (
        None if new_category_id is None else CategoryChange(*product, new_category_id)
    )


def _expire_versions(
    versions: DataFrame, products: DataFrame, merge_date: date
) -> DataFrame:
    should_expire = F.col("is_current") & known("product_id")
    expiry_columns = {
        "valid_to": F.when(should_expire, merge_date).otherwise(F.col("valid_to")),
        "is_current": F.col("is_current") & ~should_expire,
    }
    return (
        lookup_parents(versions, product_id=products)
        .withColumns(expiry_columns)
        .select(versions.columns)
    )
