"""Source database constraints, shared by the data quality checks and the ingestion jobs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_LIMIT, line_amount
from tillhouse.sources.schemas import (
    ITEM_KEY,
    PRIMARY_KEYS,
    SCHEMAS,
    TEXT_LIMITS,
    UNIQUE_COLUMNS,
    required_columns,
)

# Feeds inherit their target table's required columns. The warehouse also needs a date per order.
REQUIRED_VALUES = {
    "incoming_customers": required_columns("retail_customers"),
    "incoming_orders": required_columns("retail_orders"),
    "incoming_order_items": required_columns("retail_order_items"),
    "retail_orders": ["order_timestamp"],
}

UNIQUE_KEYS = [
    ("retail_products", ["name"]),
    ("retail_customers", ["email"]),
    ("retail_order_items", ITEM_KEY),
    ("incoming_customers", ["customer_id"]),
    ("incoming_customers", ["email"]),
    ("incoming_orders", ["order_id"]),
    ("incoming_order_items", ITEM_KEY),
]

# Maximum string lengths in the warehouse, in characters.
WAREHOUSE_TEXT_LIMITS = {
    "dim_employee": TEXT_LIMITS["retail_employees"],
    "dim_branch": {"city": 256, "region_name": 256},
    "dim_customer": TEXT_LIMITS["retail_customers"],
    "dim_product": {"category_name": 256, "name": 256},
}

_POSITIVE_COLUMNS = ("price", "quantity", "unit_price")


class ForeignKey(NamedTuple):
    """Non-null `column` values in `table` must exist in the same column of one of `parents`."""

    table: str
    column: str
    parents: list[str]


FOREIGN_KEYS = [
    ForeignKey("retail_branches", "region_id", ["retail_regions"]),
    ForeignKey("retail_employees", "branch_id", ["retail_branches"]),
    ForeignKey("retail_products", "category_id", ["retail_categories"]),
    ForeignKey("retail_orders", "customer_id", ["retail_customers"]),
    ForeignKey("retail_orders", "branch_id", ["retail_branches"]),
    ForeignKey("retail_orders", "employee_id", ["retail_employees"]),
    ForeignKey("retail_order_items", "order_id", ["retail_orders"]),
    ForeignKey("retail_order_items", "product_id", ["retail_products"]),
    ForeignKey("product_updates", "category_id", ["retail_categories"]),
    ForeignKey("incoming_orders", "customer_id", ["retail_customers"]),
    ForeignKey("incoming_orders", "branch_id", ["retail_branches"]),
    ForeignKey("incoming_orders", "employee_id", ["retail_employees"]),
    ForeignKey(
        "incoming_order_items", "order_id", ["retail_orders", "incoming_orders"]
    ),
    ForeignKey("incoming_order_items", "product_id", ["retail_products"]),
]


class ValueRule(NamedTuple):
    """A row-level check. `broken` is true where `column` violates `rule`; null counts as a pass."""

    column: str
    rule: str
    broken: Column


class TableRules(NamedTuple):
    """A table's row-level validation rules and unique keys."""

    values: list[ValueRule]
    unique: list[list[str]]


def source_rules(table: str) -> TableRules:
    """Return the row-level rules and unique keys for a source table."""
    value_rules = [*map(filled, required_columns(table)), *_text_length_rules(table)]
    value_rules += [
        positive_rule(name)
        for name in SCHEMAS[table].names
        if name in _POSITIVE_COLUMNS
    ]
    alternate_keys = [[UNIQUE_COLUMNS[table]]] if table in UNIQUE_COLUMNS else []
    return TableRules(value_rules, [PRIMARY_KEYS[table], *alternate_keys])


def dimension_rules(table: str) -> list[ValueRule]:
    """Return the price and string length rules for a warehouse table."""
    text_rules = length_rules(WAREHOUSE_TEXT_LIMITS.get(table, {}))
    return (
        [*text_rules, positive_rule("price")] if table == "dim_product" else text_rules
    )


def customer_rules() -> list[ValueRule]:
    return _text_length_rules("retail_customers")


def product_rules() -> list[ValueRule]:
    return [positive_rule("price"), *_text_length_rules("retail_products")]


def item_rules() -> list[ValueRule]:
    return [
        positive_rule("quantity"),
        positive_rule("unit_price"),
        ValueRule("unit_price", "out_of_range", F.col("unit_price") >= AMOUNT_LIMIT),
    ]


def fact_line_rules() -> list[ValueRule]:
    """Return the item rules plus a range check on the line total stored in the fact table."""
    is_out_of_range = F.abs(line_amount()) >= AMOUNT_LIMIT
    return [*item_rules(), ValueRule("line_total", "out_of_range", is_out_of_range)]


def filled(column: str) -> ValueRule:
    return ValueRule(column, "missing", F.col(column).isNull())


def positive_rule(column: str) -> ValueRule:
    return ValueRule(column, "not_positive", F.col(column) <= 0)


def length_rules(limits: Mapping[str, int]) -> list[ValueRule]:
    return [
        ValueRule(name, "too_long", F.length(name) > limit)
        for name, limit in limits.items()
    ]


def _text_length_rules(table: str) -> list[ValueRule]:
    return length_rules(TEXT_LIMITS.get(table, {}))
