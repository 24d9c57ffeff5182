"""Insert the feeds into the source tables, enforcing the source database's constraints.

Each job modifies a working copy of the source in `copy_dir` (scratch space by default), appends
only new rows, and publishes them atomically with its quarantine tables. The jobs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import STORED_AMOUNT_TYPE, tally_amount, amount_or_zero
from tillhouse.functions.rules import count_or_zero, first_matching_label
from tillhouse.intake import screening
from tillhouse.intake.screening import filter_invalid, filter_valid
from tillhouse.operators.conflicts import (
    insert_ignore,
    prune_by_id_ranges,
    filter_new_keys,
)
from tillhouse.operators.references import known, lookup_parents, filter_by_foreign_key
from tillhouse.plans.sales import aggregate_by_order
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import ITEM_KEY, SOURCE_SCHEMAS
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Draft

INSERTED = "inserted"

# The ids of all orders that `order_intake` has inserted into a working copy, each with the
# `version` of the copy in which it first appeared.
INGESTED_ORDERS_TABLE = "orders_taken_in"


def customer_insert_ignore(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Insert each new customer's first valid record, skipping duplicate emails.

    Conflicts within the feed are resolved by the lowest `record_id`. Returns all customers after
    the insert, with `inserted` flagging the new ones.
    """
    copy = WorkingCopy(spark, source_dir, copy_dir)
    existing = copy.customers
    records = materialize(screening.validate_customers(copy.incoming_customers))
    candidates = materialize(
        insert_ignore(filter_valid(records), existing, ["customer_id"], ["record_id"])
    )
    new_customers = insert_ignore(candidates, existing, ["email"], ["record_id"])
    inserted = copy.store.append("retail_customers", new_customers)
    copy.store.append_new("quarantined_customers", filter_invalid(records), "record_id")
    copy.store.publish()
    return union_with_inserted_flag(existing, inserted)


def order_items_insert_ignore(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Insert the first valid line for each new (order, product) key.

    Returns all items after the insert; only the new ones have a `line_id`.
    """
    copy = WorkingCopy(spark, source_dir, copy_dir)
    existing = copy.order_items
    lines = materialize(screening.validate_items(copy.incoming_order_items))
    new_items = materialize(
        get_new_items(filter_valid(lines), existing).select(
            *existing.columns, "line_id"
        )
    )
    copy.store.append("retail_order_items", new_items)
    copy.store.append_new("quarantined_items", filter_invalid(lines), "line_id")
    copy.store.publish()
    return existing.unionByName(new_items, allowMissingColumns=True)


def order_intake(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Insert each incoming order with all its lines, or reject the entire order.

    Returns each order's `status` ('present', 'bad_order', 'bad_line' or 'inserted') with the count
    and total amount of its inserted lines. A rejected order is retried on the next run and
    released from quarantine once inserted.
    """
    copy = WorkingCopy(spark, source_dir, copy_dir)
    store = copy.store
    lines = materialize(
        screening.validate_items(copy.incoming_order_items, copy.products)
    )
    orders = materialize(
        _with_status(screening.validate_headers(copy.incoming_orders, copy), lines)
    )
    accepted = orders.filter(F.col("status") == INSERTED)
    existing_items = prune_by_id_ranges(copy.order_items, accepted, "order_id")
    new_items = filter_by_foreign_key(
        get_new_items(filter_valid(lines), existing_items), accepted, "order_id"
    )
    ingested = accepted.select("order_id", F.lit(store.version + 1).alias("version"))
    previously_ingested = store.read_or_empty(INGESTED_ORDERS_TABLE, like=ingested)
    for quarantine_table in ("quarantined_orders", "quarantined_items"):
        screening.release_from_quarantine(store, quarantine_table, ingested, "order_id")
    inserted_items, *_ = run_concurrently(
        spark,
        [
            lambda: store.append("retail_order_items", new_items),
            lambda: store.append("retail_orders", accepted),
            lambda: store.append(INGESTED_ORDERS_TABLE, ingested),
            lambda: _quarantine_rejected(store, orders, lines, previously_ingested),
        ],
    )
    store.publish()
    return orders.join(aggregate_by_order(inserted_items), "order_id", "left").select(
        "order_id",
        "status",
        count_or_zero("lines").alias("lines_stored"),
        amount_or_zero(tally_amount()).alias("amount_stored"),
    )


def order_timestamp_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incoming orders, defaulting an omitted `order_timestamp` to `sent_at`.

    As with a SQL column default, an explicit null stays null.
    """
    timestamp = F.col("order_timestamp")
    is_omitted = F.col("timestamp_omitted") & timestamp.isNull()
    filled_timestamp = F.when(is_omitted, F.col("sent_at")).otherwise(timestamp)
    return (
        Source(spark, source_dir)
        .incoming_orders.withColumns(
            {"order_timestamp": filled_timestamp, "defaulted": is_omitted}
        )
        .select(*SOURCE_SCHEMAS["retail_orders"].names, "defaulted")
        .distinct()
    )


def get_new_items(valid_lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the line with the lowest `line_id` for each (order, product) not in `existing`.

    `unit_price` is cast to its storage type.
    """
    new_items = insert_ignore(valid_lines, existing, ITEM_KEY, ["line_id"])
    return new_items.withColumn(
        "unit_price", F.col("unit_price").cast(STORED_AMOUNT_TYPE)
    )


def union_with_inserted_flag(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union existing and new rows, with `inserted` set to true for the new ones."""
    return existing.withColumn(INSERTED, F.lit(False)).unionByName(
        new_rows.withColumn(INSERTED, F.lit(True))
    )


def _with_status(headers: DataFrame, lines: DataFrame) -> DataFrame:
    bad_line_order_ids = filter_invalid(lines).select("order_id").distinct()
    status = first_matching_label(
        {
            screening.PRESENT: F.col("reason") == screening.PRESENT,
            "bad_order": F.col("reason").isNotNull(),
            "bad_line": known("order_id"),
        },
        otherwise=INSERTED,
    )
    return lookup_parents(headers, order_id=bad_line_order_ids).select(
        *headers.columns, status.alias("status")
    )


def _quarantine_rejected(
    store: Draft, orders: DataFrame, lines: DataFrame, previously_ingested: DataFrame
) -> None:
    """Quarantine rejected orders, their lines, and lines without an order header.

    Orders ingested by an earlier run have status 'present' but do not count as rejected.
    """
    rejected = filter_new_keys(
        orders.filter(F.col("status") != INSERTED), previously_ingested, ["order_id"]
    )
    rejected_lines = (
        lines.join(rejected.select("order_id", "status"), "order_id")
        .withColumn("reason", F.coalesce("reason", F.concat(F.lit("order_"), "status")))
        .select(lines.columns)
    )
    orphan_lines = lines.join(orders, "order_id", "left_anti").withColumn(
        "reason", F.lit(screening.NO_ORDER)
    )
    rejected_with_reason = rejected.withColumn("reason", F.coalesce("reason", "status"))
    store.append_new("quarantined_orders", rejected_with_reason, "order_id")
    store.append_new(
        "quarantined_items", rejected_lines.unionByName(orphan_lines), "line_id"
    )
