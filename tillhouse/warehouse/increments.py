"""Incrementally load the warehouse from the feeds, writing only what changed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.rules import first_matching_label
from tillhouse.intake.inserts import get_new_items
from tillhouse.intake.products import get_new_products
from tillhouse.intake.screening import (
    filter_invalid,
    filter_valid,
    release_from_quarantine,
    validate_customers,
    validate_sale_lines,
)
from tillhouse.operators.conflicts import (
    last_per_key,
    prune_by_id_ranges,
    get_stored_matches,
)
from tillhouse.operators.keys import get_max_key, fill_missing_keys, with_surrogate_keys
from tillhouse.plans.sales import with_category
from tillhouse.plans.star import DIMENSIONS, WarehouseStar
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import CUSTOMER_DETAILS, ITEM_KEY
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Draft
from tillhouse.warehouse.dimensions import (
    LOAD_DATE,
    as_current_versions,
    build_calendar,
    ensure_dimension,
    open_warehouse,
)
from tillhouse.warehouse.fact import (
    FACT_TABLE,
    FACT_COLUMNS,
    HIGHEST_FACT_KEY,
    SALE_COLUMNS,
    to_fact_lines,
    with_dimension_keys,
)
from tillhouse.warehouse.history import MERGE_DATE, PRODUCT_TABLE
from tillhouse.warehouse.load import fill_with_loadable_rows

CUSTOMER_TABLE = "dim_customer"


def fact_incremental_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Append the feeds' new sales to the fact table, extend the calendar, and return the new lines.

    An empty warehouse is first loaded from the source tables. Lines that are invalid or have no
    matching dimension row are quarantined in `set_aside_feed_lines`. The next run retries them
    and releases those that have become valid.
    """
    source = Source(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    feed = validate_sale_lines(
        source.incoming_order_items, source.incoming_orders, source.products
    )
    feed, _ = run_concurrently(
        spark,
        [
            lambda: materialize(feed),
            lambda: fill_with_loadable_rows(warehouse, source, load_date),
        ],
    )
    fact = warehouse.read(FACT_TABLE)
    existing_keys = source.order_items.select(ITEM_KEY).unionByName(
        fact.select(ITEM_KEY)
    )
    new_items = materialize(
        get_new_items(
            filter_valid(feed),
            prune_by_id_ranges(existing_keys, filter_valid(feed), "order_id"),
        )
    )
    resolved_lines = with_dimension_keys(
        new_items, WarehouseStar(warehouse), *DIMENSIONS
    )
    lines = materialize(to_fact_lines(resolved_lines))
    appended_lines = append_fact_lines(warehouse, filter_valid(lines))
    extend_calendar(warehouse, appended_lines)
    rejected_lines = filter_invalid(feed).unionByName(
        filter_invalid(lines).select(feed.columns)
    )
    accepted_lines = feed.join(rejected_lines, "line_id", "left_anti")
    release_from_quarantine(
        warehouse, "set_aside_feed_lines", accepted_lines, "line_id"
    )
    warehouse.append_new("set_aside_feed_lines", rejected_lines, "line_id")
    warehouse.publish()
    return appended_lines.select("fact_key", *SALE_COLUMNS)


def dim_customer_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid record for each customer (SCD Type 1), preserving surrogate keys.

    Returns the updated dimension with each customer's `action`: inserted, updated or unchanged.
    """
    source = Source(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    existing_customers = ensure_dimension(warehouse, source, CUSTOMER_TABLE)
    incoming_customers = materialize(validate_customers(source.incoming_customers))
    changes = materialize(
        _build_customer_upserts(existing_customers, filter_valid(incoming_customers))
    )
    if not changes.isEmpty():
        warehouse.upsert(CUSTOMER_TABLE, changes, ["customer_id"])
    warehouse.append_new(
        "quarantined_customers", filter_invalid(incoming_customers), "record_id"
    )
    warehouse.publish()
    return (
        warehouse.read(CUSTOMER_TABLE)
        .join(changes.select("customer_id", "action"), "customer_id", "left")
        .select(
            *existing_customers.columns,
            F.coalesce("action", F.lit("unchanged")).alias("action"),
        )
    )


def dim_product_add_new(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    valid_from: date = MERGE_DATE,
    copy_dir: str | None = None,
) -> DataFrame:
    """Insert and return an initial version of each product added since the load.

    The SCD2 merge skips new products, so without this their sales would stay quarantined forever.
    They are also added to the working copy of the source in `copy_dir`, because a sale needs its
    product in both places: run `fact_incremental_append` on that copy.
    """
    working_copy = WorkingCopy(spark, source_dir, copy_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    ensure_dimension(warehouse, working_copy, PRODUCT_TABLE)
    working_copy.store.append("retail_products", get_new_products(working_copy))
    working_copy.store.publish()
    catalogue = with_category(working_copy.products, working_copy.categories)
    new_versions = append_members(
        warehouse, "product", as_current_versions(catalogue, valid_from)
    )
    warehouse.publish()
    return new_versions


def append_members(warehouse: Draft, dimension: str, members: DataFrame) -> DataFrame:
    """Append and return the `members` not yet in the dimension, with new surrogate keys."""
    table = f"dim_{dimension}"
    surrogate_key = f"{dimension}_key"
    natural_key = f"{dimension}_id"
    existing_members = warehouse.read(table)
    new_members = members.join(existing_members, natural_key, "left_anti")
    return warehouse.append(
        table,
        with_surrogate_keys(
            new_members,
            surrogate_key,
            [natural_key],
            get_max_key(existing_members, surrogate_key),
        ),
    )


def append_fact_lines(warehouse: Draft, lines: DataFrame) -> DataFrame:
    """Append resolved lines to the fact table with new surrogate keys, and return them."""
    max_key = warehouse.notes.get(HIGHEST_FACT_KEY) or get_max_key(
        warehouse.read(FACT_TABLE), "fact_key"
    )
    keyed_lines = with_surrogate_keys(
        lines.select(FACT_COLUMNS[1:]), "fact_key", ITEM_KEY, max_key
    )
    appended_lines = warehouse.append(FACT_TABLE, keyed_lines)
    warehouse.notes[HIGHEST_FACT_KEY] = max(
        max_key, get_max_key(appended_lines, "fact_key")
    )
    return appended_lines


def extend_calendar(warehouse: Draft, df: DataFrame) -> DataFrame:
    """Extend dim_time, without gaps, to cover every `date_key` in `df`; return the added days."""
    date_keys = (
        warehouse.read("dim_time").select("date_key").unionByName(df.select("date_key"))
    )
    calendar = build_calendar(
        date_keys.select(date_from_key(F.col("date_key")).alias("day")), "day"
    )
    return warehouse.append_new("dim_time", calendar, "date_key")


def _build_customer_upserts(
    existing_customers: DataFrame, incoming_customers: DataFrame
) -> DataFrame:
    details = F.struct(*CUSTOMER_DETAILS)
    old_values = get_stored_matches(
        existing_customers, incoming_customers, ["customer_id"]
    ).select("customer_id", "customer_key", details.alias("old"))
    action = first_matching_label(
        {"inserted": F.col("customer_key").isNull(), "updated": details != F.col("old")}
    )
    changes = (
        last_per_key(incoming_customers, ["customer_id"], ["sent_at", "record_id"])
        .join(old_values, "customer_id", "left")
        .select(*existing_customers.columns, action.alias("action"))
        .dropna(subset="action")
    )
    max_key = get_max_key(existing_customers, "customer_key")
    return fill_missing_keys(changes, "customer_key", ["customer_id"], max_key)
