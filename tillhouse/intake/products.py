"""Apply the product update feed to the catalogue and look up point-in-time prices.

Updates are applied in event-time order, (changed_at, update_id), regardless of arrival order. A
null field leaves the existing value unchanged, and an invalid update is rejected entirely.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import count_or_zero, first_matching_label
from tillhouse.intake.inserts import union_with_inserted_flag
from tillhouse.intake.screening import (
    filter_invalid,
    filter_valid,
    validate_product_updates,
)
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.conflicts import insert_ignore
from tillhouse.operators.references import known, lookup_parents, filter_by_foreign_key
from tillhouse.plans.sales import filter_dated_orders
from tillhouse.scratch import materialize
from tillhouse.sources.source import Source, WorkingCopy

PRODUCT_FIELDS = ["category_id", "name", "price"]
UPDATE_ORDER = ("changed_at", "update_id")

# The ids of the updates already applied to a working copy's products.
APPLIED_UPDATES_TABLE = "applied_product_updates"


def product_updates_apply(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Apply the feed to a working copy of the products and quarantine invalid updates.

    Returns the resulting products, each with the number of `updates_applied` by this run.
    """
    copy = WorkingCopy(spark, source_dir, copy_dir)
    updates = materialize(
        validate_product_updates(copy.product_updates, copy.categories)
    )
    products = materialize(apply_product_updates(copy, filter_valid(updates)))
    copy.store.replace("retail_products", products.drop("updates_applied"))
    matched = filter_by_foreign_key(filter_valid(updates), products, "product_id")
    copy.store.append_new(
        APPLIED_UPDATES_TABLE, matched.select("update_id"), "update_id"
    )
    copy.store.append_new(
        "quarantined_product_updates", filter_invalid(updates), "update_id"
    )
    copy.store.publish()
    return products


def product_insert_ignore(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Insert new products for which the feed sets every field, skipping duplicate names.

    Returns all products in the working copy, with `inserted` flagging the new ones.
    """
    copy = WorkingCopy(spark, source_dir, copy_dir)
    existing = copy.products
    inserted = copy.store.append("retail_products", get_new_products(copy))
    copy.store.publish()
    return union_with_inserted_flag(existing, inserted)


def order_price_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each incoming line's list price at order time and whether `unit_price` matches it."""
    source = Source(spark, source_dir)
    price_updates = get_valid_updates(source).dropna(subset=["product_id", "price"])
    lines = get_timestamped_incoming_lines(source).join(
        source.products.select("product_id", F.col("price").alias("opening_price")),
        "product_id",
    )
    priced_lines = as_of_join(
        lines,
        price_updates,
        "product_id",
        ("order_timestamp", "line_id"),
        UPDATE_ORDER,
        ["price"],
    )
    list_price = F.coalesce("price", "opening_price")
    return priced_lines.select(
        "line_id",
        "order_id",
        "product_id",
        list_price.alias("list_price"),
        (F.col("unit_price") == list_price).alias("price_matches"),
    )


def category_name_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve category names to ids by exact match and flag conflicts with the supplied id."""
    source = Source(spark, source_dir)
    resolved_id = F.col("resolved_category_id")
    category_lookup = source.categories.groupBy("category_name").agg(
        F.min("category_id").alias("resolved_category_id")
    )
    status = first_matching_label(
        {
            "unknown": resolved_id.isNull(),
            "conflict": F.col("category_id") != resolved_id,
        },
        "resolved",
    )
    return (
        source.product_updates.select(
            "update_id", "product_id", "category_name", "category_id"
        )
        .dropna(subset="category_name")
        .distinct()
        .join(category_lookup, "category_name", "left")
        .select(
            "update_id",
            "product_id",
            "category_name",
            resolved_id,
            status.alias("status"),
        )
    )


def get_valid_updates(source: Source, changed_before: date | None = None) -> DataFrame:
    """Return deduplicated valid updates, optionally only those earlier than `changed_before`."""
    updates = source.product_updates
    if changed_before is not None:
        updates = updates.filter(F.col("changed_at").cast("date") < changed_before)
    return filter_valid(validate_product_updates(updates, source.categories))


def merge_updates(
    updates: DataFrame, group_keys: Sequence[str], is_pending: Column | None = None
) -> DataFrame:
    """Merge each group's updates into one row with the latest non-null value of each field.

    With `is_pending`, a field is null unless the update that last set it is pending, and the
    `updates` column counts only pending updates.
    """
    is_pending = F.lit(True) if is_pending is None else is_pending

    def latest_non_null(field: Column) -> Column:
        return F.max_by(
            F.when(is_pending, field),
            F.when(field.isNotNull(), F.struct(*UPDATE_ORDER)),
        )

    fields = [latest_non_null(F.col(name)).alias(name) for name in PRODUCT_FIELDS]
    return updates.groupBy(*group_keys).agg(
        *fields, F.count_if(is_pending).alias("updates")
    )


def apply_product_updates(
    source: Source, updates: DataFrame, add_new: bool = False
) -> DataFrame:
    """Return the products with valid `updates` applied. With `add_new`, perform an upsert.

    Previously applied updates are not reapplied, so they cannot overwrite a later manual edit.
    They still take precedence over older, late-arriving updates.
    """
    updates = updates.dropna(subset="product_id")
    is_pending = None
    if APPLIED_UPDATES_TABLE in source.store:
        updates = lookup_parents(
            updates, update_id=source.store.read(APPLIED_UPDATES_TABLE)
        )
        is_pending = ~known("update_id")
    net_changes = merge_updates(updates, ["product_id"], is_pending).withColumnsRenamed(
        {name: f"new_{name}" for name in PRODUCT_FIELDS}
    )
    return source.products.join(
        net_changes, "product_id", "full" if add_new else "left"
    ).select(
        "product_id",
        *[F.coalesce(f"new_{name}", name).alias(name) for name in PRODUCT_FIELDS],
        count_or_zero("updates").alias("updates_applied"),
    )


def get_new_products(source: Source) -> DataFrame:
    """Return new products whose updates set every field, keeping the lowest id per unused name."""
    complete_products = (
        merge_updates(get_valid_updates(source), ["product_id"])
        .drop("updates")
        .dropna()
    )
    candidates = materialize(
        complete_products.join(source.products, "product_id", "left_anti")
    )
    return insert_ignore(candidates, source.products, ["name"], ["product_id"])


def get_timestamped_incoming_lines(source: Source) -> DataFrame:
    """Return deduplicated incoming lines whose incoming order has an `order_timestamp`."""
    orders = (
        filter_dated_orders(source.incoming_orders)
        .select("order_id", "order_timestamp")
        .distinct()
    )
    lines = source.incoming_order_items.select(
        "line_id", "order_id", "product_id", "unit_price"
    )
    return lines.distinct().join(orders, "order_id")
