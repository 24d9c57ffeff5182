"""Validate feed rows: drop redelivered duplicates and tag invalid rows with a rejection `reason`.

Batch and streaming jobs share these validators, so both accept exactly the same rows.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import first_matching_label
from tillhouse.operators.conflicts import prune_by_id_ranges, get_stored_matches
from tillhouse.operators.references import (
    is_orphan,
    known,
    lookup_parents,
    lookup_parents_salted,
)
from tillhouse.quality import rules
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft

NO_ORDER = "no_order"
PRESENT = "present"


def validate_customers(records: DataFrame) -> DataFrame:
    violations = _missing_value_conditions(
        rules.REQUIRED_VALUES["incoming_customers"]
    ) | _violation_conditions(rules.customer_rules())
    return _with_rejection_reason(records.distinct(), records.columns, violations)


def validate_product_updates(updates: DataFrame, categories: DataFrame) -> DataFrame:
    """Validate the non-null fields of each update. A null field means "unchanged"."""
    violations = {"unknown_category": is_orphan("category_id")} | _violation_conditions(
        rules.product_rules()
    )
    candidates = lookup_parents(updates.distinct(), category_id=categories)
    return _with_rejection_reason(candidates, updates.columns, violations)


def validate_headers(headers: DataFrame, source: Source) -> DataFrame:
    """Validate order headers against the source tables. The employee and timestamp are nullable."""
    orders = prune_by_id_ranges(source.orders, headers, "order_id")
    candidates = lookup_parents_salted(
        lookup_parents(
            headers.distinct(),
            order_id=get_stored_matches(orders, headers, ["order_id"]),
        ),
        headers,
        customer_id=source.customers,
        branch_id=source.branches,
        employee_id=source.employees,
    )
    violations = {
        PRESENT: known("order_id"),
        "bad_customer": ~known("customer_id"),
        "bad_branch": ~known("branch_id"),
        "bad_employee": is_orphan("employee_id"),
    }
    return _with_rejection_reason(candidates, headers.columns, violations)


def validate_items(lines: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Validate order lines against the item table's rules and, if provided, `products`."""
    candidates = lines.distinct()
    violations = _missing_value_conditions(
        rules.REQUIRED_VALUES["incoming_order_items"]
    ) | _violation_conditions(rules.item_rules())
    if products is not None:
        candidates = lookup_parents_salted(candidates, lines, product_id=products)
        violations["unknown_product"] = ~known("product_id")
    return _with_rejection_reason(candidates, lines.columns, violations)


def validate_sale_lines(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order lines to their headers and validate them as sales facts.

    The reason is `NO_ORDER` only if the line is valid apart from its missing header.
    """
    headers = headers.drop("sent_at", "timestamp_omitted").distinct()
    joined = lookup_parents_salted(lines.distinct(), lines, product_id=products).join(
        headers.withColumn("has_header", F.lit(True)), "order_id", "left"
    )
    violations = {
        **_missing_value_conditions(rules.REQUIRED_VALUES["incoming_order_items"]),
        **_violation_conditions(rules.fact_line_rules()),
        "unknown_product": ~known("product_id"),
        NO_ORDER: F.col("has_header").isNull(),
        "undated": F.col("order_timestamp").isNull(),
    }
    return _with_rejection_reason(
        joined, dict.fromkeys([*lines.columns, *headers.columns]), violations
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_invalid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull())


def release_from_quarantine(
    store: Draft, quarantine_table: str, accepted: DataFrame, key: str
) -> None:
    """Remove quarantined rows whose `key` is in `accepted`. Skips the rewrite if none match."""
    quarantined = store.read_or_empty(quarantine_table, like=accepted)
    if not get_stored_matches(quarantined, accepted, [key]).isEmpty():
        store.replace(
            quarantine_table,
            quarantined.join(accepted, key, "left_anti").select(quarantined.columns),
        )


def _missing_value_conditions(columns: Sequence[str]) -> dict[str, Column]:
    return _violation_conditions([rules.filled(name) for name in columns])


def _violation_conditions(value_rules: Sequence[rules.ValueRule]) -> dict[str, Column]:
    return {
        f"{column}_{rule}": is_violated for column, rule, is_violated in value_rules
    }


def _with_rejection_reason(
    df: DataFrame, columns: Iterable[str], violations: dict[str, Column]
) -> DataFrame:
    return df.select(*columns, first_matching_label(violations).alias("reason"))
