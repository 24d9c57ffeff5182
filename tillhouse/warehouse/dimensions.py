"""Load the five dimension tables.

Each `dim_*_load` publishes its table in `warehouse_dir` (scratch space by default) and returns it.
Tables that already have rows are not reloaded, so existing surrogate keys never change.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts, date_key
from tillhouse.functions.money import STORED_AMOUNT_TYPE
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.operators.stack import union_all
from tillhouse.plans.sales import filter_dated_orders
from tillhouse.plans.star import get_dimension_members
from tillhouse.quality.rules import WAREHOUSE_TEXT_LIMITS, ValueRule, dimension_rules
from tillhouse.scratch import create_scratch_folder
from tillhouse.session import run_concurrently
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft, Snapshot

log = logging.getLogger(__name__)

# Date of the initial warehouse load, used as `valid_from` for the initial product versions.
LOAD_DATE = date(2025, 1, 1)

DIMENSION_TABLES = (
    "dim_time",
    "dim_employee",
    "dim_branch",
    "dim_customer",
    "dim_product",
)

_CALENDAR_PARTS = ("week", "month", "year", "quarter")


def dim_time_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one row per day from the first order to the last, including days without sales."""
    return _load_dimension(spark, source_dir, warehouse_dir, "dim_time")


def dim_employee_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all employees. Their branch is omitted because each sale records its own branch."""
    return _load_dimension(spark, source_dir, warehouse_dir, "dim_employee")


def dim_branch_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all branches that have a matching region, adding the region name."""
    return _load_dimension(spark, source_dir, warehouse_dir, "dim_branch")


def dim_customer_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all customers with their source attributes unchanged."""
    return _load_dimension(spark, source_dir, warehouse_dir, "dim_customer")


def dim_product_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Load an initial version, valid from `load_date`, of each product with a matching category."""
    return _load_dimension(spark, source_dir, warehouse_dir, "dim_product", load_date)


def dimension_load_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Load the dimensions that have price or length rules and report data quality metrics.

    Returns, per column with a rule, its non-null `rows_checked`, the `bad_rows`, and the `longest`
    text length or the `lowest_price`. Violations are recorded in the load metadata, but do not
    alter the data or fail the load.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    tables = list(WAREHOUSE_TEXT_LIMITS)
    if empty_tables := [table for table in tables if not warehouse.has_rows(table)]:
        write_dimensions(warehouse, Source(spark, source_dir), empty_tables, load_date)
        note_breaches(warehouse, empty_tables)
        warehouse.publish()
    return union_all(_audit_dimension(warehouse, table) for table in tables)


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Draft:
    """Open a draft of the warehouse in `warehouse_dir`, or of a new one in scratch space."""
    return Draft(spark, warehouse_dir or create_scratch_folder(spark, "warehouse"))


def ensure_dimension(
    warehouse: Draft, source: Source, table: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Return the stored dimension, loading and publishing it first if it is empty."""
    if not warehouse.has_rows(table):
        write_dimensions(warehouse, source, [table], load_date)
        note_breaches(warehouse, [table])
        warehouse.publish()
    return warehouse.read(table)


def write_dimensions(
    warehouse: Draft, source: Source, tables: Sequence[str], load_date: date
) -> None:
    """Rebuild and overwrite the given dimension tables concurrently."""

    def write_table(table: str) -> None:
        warehouse.replace(table, build_dimension(source, table, load_date))

    run_concurrently(source.spark, [partial(write_table, table) for table in tables])


def note_breaches(warehouse: Draft, tables: Sequence[str]) -> None:
    """Log price and length violations in `tables` and record them under `dimension_breaches`."""
    violations = {table: {} for table in tables if table in WAREHOUSE_TEXT_LIMITS}
    if not violations:
        return
    for result in union_all(
        _audit_dimension(warehouse, table) for table in violations
    ).collect():
        if result.bad_rows:
            table, column = result.table_name, result.column_name
            log.warning(
                "%s.%s breaks its limit in %d rows", table, column, result.bad_rows
            )
            violations[table][column] = result.bad_rows
    warehouse.notes["dimension_breaches"] = (
        warehouse.notes.get("dimension_breaches", {}) | violations
    )


def build_dimension(source: Source, table: str, load_date: date) -> DataFrame:
    """Build the rows for a dimension's initial load, including their keys."""
    dimension = table.removeprefix("dim_")
    if dimension == "time":
        return build_calendar(filter_dated_orders(source.orders), "order_date")
    members = get_dimension_members(source, dimension)
    if dimension == "product":
        members = as_current_versions(members, load_date)
    return with_surrogate_keys(members, f"{dimension}_key", [f"{dimension}_id"])


def build_calendar(dates: DataFrame, date_col: str) -> DataFrame:
    """Build dim_time rows from the earliest to the latest date in `date_col`."""
    return (
        dates.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
        .select(F.explode("days").alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            *calendar_parts("full_date", *_CALENDAR_PARTS),
        )
        .withColumns({part: F.col(part).cast("smallint") for part in _CALENDAR_PARTS})
    )


def as_current_versions(products: DataFrame, valid_from: date) -> DataFrame:
    return products.withColumns(
        {
            "valid_from": F.lit(valid_from),
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )


def _audit_dimension(warehouse: Snapshot, table: str) -> DataFrame:
    def build_metrics(rule: ValueRule) -> Column:
        is_text = rule.rule == "too_long"
        null_value = F.lit(None)
        return F.struct(
            F.lit(table).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.count(rule.column).alias("rows_checked"),
            F.count_if(rule.broken).alias("bad_rows"),
            (F.max(F.length(rule.column)) if is_text else null_value)
            .cast("int")
            .alias("longest"),
            (null_value if is_text else F.min(rule.column))
            .cast(STORED_AMOUNT_TYPE)
            .alias("lowest_price"),
        )

    column_metrics = F.array([build_metrics(rule) for rule in dimension_rules(table)])
    return (
        warehouse.read(table)
        .agg(column_metrics.alias("columns"))
        .select(F.inline("columns"))
    )


def _load_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    table: str,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir)
    return ensure_dimension(warehouse, Source(spark, source_dir), table, load_date)
