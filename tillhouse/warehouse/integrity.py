"""Validate the star schema's constraints in a job, since Parquet does not enforce them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount
from tillhouse.quality.constraints import count_violations
from tillhouse.quality.rules import (
    ForeignKey,
    TableRules,
    ValueRule,
    dimension_rules,
    filled,
    positive_rule,
)
from tillhouse.sources.schemas import ITEM_KEY
from tillhouse.sources.source import Source
from tillhouse.sources.store import Snapshot
from tillhouse.warehouse.dimensions import DIMENSION_TABLES, LOAD_DATE, open_warehouse
from tillhouse.warehouse.fact import FACT_TABLE
from tillhouse.warehouse.history import PRODUCT_TABLE
from tillhouse.warehouse.load import WAREHOUSE_TABLES, fill_with_loadable_rows
from tillhouse.warehouse.versions import find_invalid_versions

# Nullable columns. All others are required.
OPTIONAL_COLUMNS = {
    "dim_product": ["valid_to", "is_current"],
    "dim_customer": ["address"],
    FACT_TABLE: ["employee_key", "employee_id"],
}

WAREHOUSE_KEYS = {
    "dim_time": [["date_key"]],
    "dim_employee": [["employee_key"], ["employee_id"]],
    "dim_branch": [["branch_key"], ["branch_id"]],
    "dim_customer": [["customer_key"], ["customer_id"]],
    "dim_product": [["product_key"]],
    FACT_TABLE: [["fact_key"], ITEM_KEY],
}


def warehouse_integrity_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that violate each warehouse constraint, including product history checks.

    If `input_dir` holds source tables instead, their loadable rows are loaded into a scratch
    warehouse and checked there.
    """
    warehouse = Snapshot(spark, input_dir)
    if FACT_TABLE not in warehouse:
        warehouse = open_warehouse(spark, None)
        fill_with_loadable_rows(warehouse, Source(spark, input_dir), LOAD_DATE)
    constraint_violations = count_violations(
        warehouse.read,
        {
            table: table_rules(table, warehouse.read(table).columns)
            for table in WAREHOUSE_TABLES
        },
        [
            ForeignKey(FACT_TABLE, WAREHOUSE_KEYS[table][0][0], [table])
            for table in DIMENSION_TABLES
        ],
    )
    history_violations = find_invalid_versions(warehouse.read(PRODUCT_TABLE)).agg(
        F.lit(PRODUCT_TABLE), F.lit("valid_to"), F.lit("broken_history"), F.count("*")
    )
    return constraint_violations.union(history_violations)


def table_rules(table: str, columns: list[str]) -> TableRules:
    """Build the value and uniqueness constraints for a warehouse table with the given `columns`."""
    value_rules = [
        filled(name) for name in columns if name not in OPTIONAL_COLUMNS.get(table, [])
    ]
    value_rules += dimension_rules(table)
    if table == FACT_TABLE:
        value_rules += [
            positive_rule("quantity"),
            # Unlike the source, the fact table allows a zero unit price for free items.
            ValueRule("unit_price", "negative", F.col("unit_price") < 0),
            ValueRule(
                "line_total", "miscalculated", F.col("line_total") != line_amount()
            ),
        ]
    return TableRules(value_rules, WAREHOUSE_KEYS[table])
