"""Recurring incremental load: validate feeds against source constraints and load the warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.intake.inserts import (
    INGESTED_ORDERS_TABLE,
    customer_insert_ignore,
    order_intake,
)
from tillhouse.intake.products import product_insert_ignore
from tillhouse.intake.screening import filter_invalid, filter_valid
from tillhouse.operators.conflicts import (
    build_id_range_filter,
    filter_new_keys,
    get_stored_matches,
)
from tillhouse.operators.references import filter_by_foreign_key
from tillhouse.operators.stack import union_all
from tillhouse.plans.star import DIMENSIONS, WarehouseStar, get_dimension_members
from tillhouse.scratch import materialize, create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import ITEM_KEY
from tillhouse.sources.source import COPY_ID, Source
from tillhouse.sources.store import Draft
from tillhouse.warehouse.dimensions import (
    LOAD_DATE,
    as_current_versions,
    open_warehouse,
)
from tillhouse.warehouse.fact import FACT_TABLE, QUARANTINE_TABLE, resolve_item_keys
from tillhouse.warehouse.history import MERGE_DATE
from tillhouse.warehouse.increments import (
    append_fact_lines,
    append_members,
    extend_calendar,
)
from tillhouse.warehouse.load import fill_with_loadable_rows

# Metadata key for the high-water mark: the last working copy version whose orders were loaded.
CATCH_UP_MARKER = "caught_up_with"


def warehouse_catch_up(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    warehouse_dir: str | None = None,
    run_date: date = MERGE_DATE,
) -> DataFrame:
    """Ingest new customers, products and orders, and append the accepted rows to the warehouse.

    The warehouse ends up with the same rows as a full load of the working copy in `copy_dir`.
    Every step is idempotent, so an interrupted run can safely be restarted.
    Returns the `rows_added` count for each table.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    copy_dir = copy_dir or create_scratch_folder(spark, "source")

    def ingest_feeds() -> None:
        for job in (customer_insert_ignore, product_insert_ignore, order_intake):
            job(spark, source_dir, copy_dir)

    initial_load = partial(
        fill_with_loadable_rows, warehouse, Source(spark, source_dir), LOAD_DATE
    )
    run_concurrently(spark, [initial_load, ingest_feeds])
    working_copy = Source(spark, copy_dir)

    def add_members(dimension: str) -> tuple[str, DataFrame]:
        members = get_dimension_members(working_copy, dimension)
        if dimension == "product":
            members = as_current_versions(members, run_date)
        return f"dim_{dimension}", append_members(warehouse, dimension, members)

    added_by_table = dict(
        run_concurrently(spark, [partial(add_members, name) for name in DIMENSIONS])
    )
    added_by_table |= _append_sales(warehouse, working_copy)
    warehouse.publish()
    return union_all(
        df.agg(F.lit(table).alias("table_name"), F.count("*").alias("rows_added"))
        for table, df in added_by_table.items()
    )


def _append_sales(warehouse: Draft, working_copy: Source) -> dict[str, DataFrame]:
    """Append new sales and retry quarantined items, whose order or customer may have arrived."""
    copy_id = working_copy.store.notes[COPY_ID]
    last_loaded_version = warehouse.notes.get(CATCH_UP_MARKER, {}).get(copy_id, 0)
    warehouse.notes[CATCH_UP_MARKER] = {copy_id: working_copy.store.version}
    ingested_orders = working_copy.store.read(INGESTED_ORDERS_TABLE).filter(
        F.col("version") > last_loaded_version
    )
    in_id_range = build_id_range_filter(ingested_orders, "order_id")
    ingested_items = materialize(
        filter_by_foreign_key(
            working_copy.order_items.filter(in_id_range), ingested_orders, "order_id"
        )
    )
    pending_items = materialize(
        filter_new_keys(
            ingested_items, warehouse.read(FACT_TABLE).filter(in_id_range), ITEM_KEY
        )
        .unionByName(warehouse.read(QUARANTINE_TABLE).drop("reason"))
        .distinct()
    )
    parent_orders = get_stored_matches(working_copy.orders, pending_items, ["order_id"])
    lines = materialize(
        resolve_item_keys(pending_items, parent_orders, WarehouseStar(warehouse))
    )
    warehouse.replace(
        QUARANTINE_TABLE, filter_invalid(lines).select(*pending_items.columns, "reason")
    )
    new_orders = filter_by_foreign_key(
        working_copy.orders.filter(in_id_range), ingested_orders, "order_id"
    )
    date_keys = new_orders.select(date_key("order_timestamp").alias("date_key"))
    return {
        "dim_time": extend_calendar(warehouse, date_keys),
        FACT_TABLE: append_fact_lines(warehouse, filter_valid(lines)),
    }
