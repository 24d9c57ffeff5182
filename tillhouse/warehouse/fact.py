"""Build the fact table: one row per order and product, with foreign keys to the dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import (
    STORED_AMOUNT_TYPE,
    line_amount,
    amount_or_zero,
    sum_tally,
    with_tally,
)
from tillhouse.functions.rules import any_of, count_or_zero, first_matching_label
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.skew import salted_lookup_join
from tillhouse.plans.star import ORDER_DIMENSIONS, SourceStar, Star
from tillhouse.sources.schemas import ITEM_KEY, SOURCE_SCHEMAS
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft

FACT_TABLE = "fact_retail"
QUARANTINE_TABLE = "set_aside_items"
QUARANTINE_COLUMNS = [*SOURCE_SCHEMAS["retail_order_items"].names, "reason"]
# Metadata key that caches the maximum fact key, so appends don't have to scan for it.
HIGHEST_FACT_KEY = "highest_fact_key"

FACT_COLUMNS = [
    "fact_key",
    "date_key",
    "product_key",
    "branch_key",
    "customer_key",
    "employee_key",
    "order_id",
    "product_id",
    "branch_id",
    "customer_id",
    "employee_id",
    "quantity",
    "unit_price",
    "line_total",
]

# Columns of a fact line with the source's natural keys and no surrogate keys.
SALE_COLUMNS = [
    "order_id",
    "product_id",
    "date_key",
    "branch_id",
    "customer_id",
    "employee_id",
    "quantity",
    "unit_price",
    "line_total",
]

# Reasons to exclude an item from the fact table: it is not a sale, or it fails validation.
NON_SALE_REASONS = ("no_order", "undated")
REJECTION_REASONS = ("no_dimension", "bad_value")
LOADED = "loaded"


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line, unit and amount totals for loaded items and for each exclusion reason.

    The outcomes come from the same query plan as the load, and sum to the order item totals.
    """
    source = Source(spark, source_dir)
    totals = (
        with_tally(
            resolve_item_keys(source.order_items, source.orders, SourceStar(source))
        )
        .groupBy(F.coalesce("reason", F.lit(LOADED)).alias("outcome"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            sum_tally().alias("amount"),
        )
    )
    outcomes = spark.tvf.explode(
        F.lit([*NON_SALE_REASONS, *REJECTION_REASONS, LOADED])
    ).toDF("outcome")
    return outcomes.join(totals, "outcome", "left").select(
        "outcome",
        count_or_zero("lines").alias("lines"),
        count_or_zero("units").alias("units"),
        amount_or_zero("amount").alias("amount"),
    )


def resolve_item_keys(items: DataFrame, orders: DataFrame, star: Star) -> DataFrame:
    """Look up each item's dimension keys in `star`, setting `reason` if it cannot be loaded.

    Keys are looked up before items are joined to orders, so the wide rows are never shuffled and
    the lines of each order stay colocated.
    """
    orders = with_dimension_keys(orders, star, *ORDER_DIMENSIONS).withColumn(
        "has_order", F.lit(True)
    )
    lines = with_dimension_keys(items, star, "product").join(orders, "order_id", "left")
    no_order_reason = F.when(F.col("has_order").isNull(), "no_order")
    return to_fact_lines(lines).withColumn(
        "reason", F.coalesce(no_order_reason, "reason")
    )


def with_dimension_keys(df: DataFrame, star: Star, *dimensions: str) -> DataFrame:
    """Add the surrogate key of each dimension's current row, or null if the ID has no match.

    Skewed keys, such as the walk-in customer or the carrier bag product, are detected from row
    counts in `df` and salted.
    """
    for dimension in dimensions:
        key_lookup = star.current(dimension).select(
            f"{dimension}_id", f"{dimension}_key"
        )
        df = salted_lookup_join(df, key_lookup, [f"{dimension}_id"], df)
    if "employee" in dimensions:
        # The employee is optional on a sale, so an unmatched ID is set to null.
        matched_employee_id = F.when(
            F.col("employee_key").isNotNull(), F.col("employee_id")
        )
        df = df.withColumn("employee_id", matched_employee_id)
    return df


def with_measures(lines: DataFrame) -> DataFrame:
    """Add `date_key` and `line_total`. The total is null if it overflows the stored type."""
    return lines.withColumns(
        {
            "date_key": date_key("order_timestamp"),
            "line_total": line_amount().try_cast(STORED_AMOUNT_TYPE),
        }
    )


def to_fact_lines(resolved_lines: DataFrame) -> DataFrame:
    """Add measures to lines with resolved dimension keys, and a `reason` to invalid lines."""
    required_keys = ("product_key", "branch_key", "customer_key")
    failure_conditions = {
        "undated": F.col("order_timestamp").isNull(),
        "no_dimension": any_of(F.col(key).isNull() for key in required_keys),
        "bad_value": any_of(
            [
                F.col("quantity") < 1,
                F.col("unit_price") < 0,
                F.col("line_total").isNull(),
            ]
        ),
    }
    return with_measures(resolved_lines).withColumn(
        "reason", first_matching_label(failure_conditions)
    )


def write_fact(warehouse: Draft, bound: DataFrame) -> None:
    """Overwrite the fact and quarantine tables in one pass over the resolved items in `bound`.

    Each file is sorted by order, so order totals are partially aggregated before any shuffle.
    Since IDs mostly increase over time, Parquet statistics also let a filter on order or date
    skip most of the file.
    """
    target_table = F.when(F.col("reason").isNull(), FACT_TABLE).otherwise(
        QUARANTINE_TABLE
    )
    routed_lines = bound.select(
        *FACT_COLUMNS[1:], "reason", target_table.alias("table")
    )
    columns_by_table = {FACT_TABLE: FACT_COLUMNS, QUARANTINE_TABLE: QUARANTINE_COLUMNS}
    warehouse.notes.pop(HIGHEST_FACT_KEY, None)
    warehouse.replace_routed(
        with_surrogate_keys(routed_lines, "fact_key", ["table", *ITEM_KEY]),
        "table",
        columns_by_table,
    )
