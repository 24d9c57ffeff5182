"""Deletes that enforce the source's foreign key actions: CASCADE, SET NULL and RESTRICT.

Each job modifies a working copy of the source in `copy_dir` (scratch space by default) and
publishes parent and child tables atomically, so readers never see a partial delete.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import count_or_zero, first_matching_label
from tillhouse.operators.conflicts import get_stored_matches
from tillhouse.operators.references import (
    cascade,
    known,
    lookup_parents,
    filter_by_foreign_key,
    set_null,
)
from tillhouse.operators.sizing import scale_tasks_to_input
from tillhouse.operators.stack import union_all
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import PRIMARY_KEYS
from tillhouse.sources.source import WorkingCopy

ORDER_RETENTION_CUTOFF = date(2023, 7, 1)
IDLE_SINCE = date(2024, 1, 1)

# Parent tables in deletion order, with the ON DELETE action for each child table.
RESTRICT = None
ON_DELETE = {
    "retail_orders": {"retail_order_items": cascade},
    "retail_employees": {"retail_orders": set_null},
    "retail_customers": {"retail_orders": RESTRICT},
    "retail_products": {"retail_order_items": RESTRICT},
    "retail_branches": {"retail_orders": RESTRICT, "retail_employees": set_null},
    "retail_categories": {"retail_products": RESTRICT},
    "retail_regions": {"retail_branches": RESTRICT},
}


def delete_by_id(copy: WorkingCopy, requests: DataFrame) -> DataFrame:
    """Delete the rows listed in `requests` (table_name, id), processing child tables first.

    Null ids are ignored and requests are deduplicated. Returns each request's `outcome`: 'absent',
    'refused' if a RESTRICT foreign key still references the row, or 'deleted'. `referring_rows`
    counts the child rows that blocked the delete, or else those that were cascaded or set to null.
    """
    with scale_tasks_to_input(copy.orders, copy.order_items, copy.customers):
        return _delete_in_dependency_order(copy, requests)


def _delete_in_dependency_order(copy: WorkingCopy, requests: DataFrame) -> DataFrame:
    requests = requests.select("table_name", F.col("id").cast("bigint")).dropna(
        subset="id"
    )
    requests = materialize(requests.distinct())
    is_deletable = F.coalesce(F.col("table_name").isin(*ON_DELETE), F.lit(False))
    if invalid_request := requests.filter(~is_deletable).first():
        raise ValueError(f"cannot delete by id from {invalid_request.table_name}")
    tables = {name: copy.table(name) for name in PRIMARY_KEYS}
    changed_tables = set()
    outcomes = []
    for table, child_actions in ON_DELETE.items():
        (key,) = PRIMARY_KEYS[table]
        ids = requests.filter(F.col("table_name") == table).withColumnRenamed("id", key)
        evaluated = materialize(_evaluate_delete_requests(ids, table, tables))
        outcomes.append(evaluated.withColumnRenamed(key, "id"))
        deleted = evaluated.filter(F.col("outcome") == "deleted")
        if not deleted.isEmpty():
            for name, action in {table: cascade, **child_actions}.items():
                if action is not RESTRICT:
                    tables[name] = action(tables[name], deleted, key)
                    changed_tables.add(name)
    _publish(copy, **{name: tables[name] for name in changed_tables})
    return union_all(outcomes)


def order_delete_cascade(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    before: date = ORDER_RETENTION_CUTOFF,
) -> DataFrame:
    """Delete orders older than `before`, cascading to their items. Returns the remaining items."""
    copy = WorkingCopy(spark, source_dir, copy_dir)
    is_expired = F.coalesce(
        F.col("order_timestamp").cast("date") < before, F.lit(False)
    )
    _publish(
        copy,
        retail_orders=copy.orders.filter(~is_expired),
        retail_order_items=cascade(
            copy.order_items, copy.orders.filter(is_expired), "order_id"
        ),
    )
    return copy.order_items


def employee_delete_set_null(
    spark: SparkSession, source_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Delete employees with no branch and null their orders' `employee_id`. Returns all orders."""
    copy = WorkingCopy(spark, source_dir, copy_dir)
    has_no_branch = F.col("branch_id").isNull()
    _publish(
        copy,
        retail_employees=copy.employees.filter(~has_no_branch),
        retail_orders=set_null(
            copy.orders, copy.employees.filter(has_no_branch), "employee_id"
        ),
    )
    return copy.orders


def branch_delete_restrict(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    idle_since: date = IDLE_SINCE,
) -> DataFrame:
    """Delete branches with no orders on or after `idle_since`, unless any order references them.

    Employees of deleted branches get a null `branch_id`. Returns each branch's outcome: 'kept',
    'refused' or 'deleted'.
    """
    copy = WorkingCopy(spark, source_dir, copy_dir)
    order_stats = copy.orders.groupBy("branch_id").agg(
        F.count("*").alias("orders"),
        F.max("order_timestamp").cast("date").alias("last_date"),
    )
    outcome = first_matching_label(
        {"kept": F.col("last_date") >= idle_since, "refused": F.col("orders") > 0},
        "deleted",
    )
    branches = materialize(
        copy.branches.join(order_stats, "branch_id", "left").select(
            "branch_id",
            outcome.alias("outcome"),
            count_or_zero("orders").alias("referring_orders"),
        )
    )
    deleted = branches.filter(F.col("outcome") == "deleted")
    detached_counts = (
        filter_by_foreign_key(copy.employees, deleted, "branch_id")
        .groupBy("branch_id")
        .count()
    )
    _publish(
        copy,
        retail_branches=copy.branches.join(deleted, "branch_id", "left_anti"),
        retail_employees=set_null(copy.employees, deleted, "branch_id"),
    )
    return branches.join(detached_counts, "branch_id", "left").select(
        *branches.columns, count_or_zero("count").alias("employees_detached")
    )


def _evaluate_delete_requests(
    ids: DataFrame, table: str, tables: dict[str, DataFrame]
) -> DataFrame:
    (key,) = PRIMARY_KEYS[table]
    references = union_all(
        tables[child].select(key, F.lit(action is RESTRICT).alias("blocks"))
        for child, action in ON_DELETE[table].items()
    )
    # Aggregate before the join to avoid skew from hot keys (the walk-in customer, the carrier bag).
    reference_counts = references.groupBy(key).agg(
        F.count_if("blocks").alias("blocking"), F.count("*").alias("referring")
    )
    is_absent = ~known(key)
    is_blocked = F.col("blocking") > 0
    outcome = first_matching_label(
        {"absent": is_absent, "refused": is_blocked}, "deleted"
    )
    referring_rows = (
        F.when(is_absent, 0)
        .when(is_blocked, F.col("blocking"))
        .otherwise(F.col("referring"))
    )
    joined = lookup_parents(ids, **{key: get_stored_matches(tables[table], ids, [key])})
    return joined.join(
        get_stored_matches(reference_counts, ids, [key]), key, "left"
    ).select(
        *ids.columns,
        outcome.alias("outcome"),
        count_or_zero(referring_rows).alias("referring_rows"),
    )


def _publish(copy: WorkingCopy, **tables: DataFrame) -> None:
    run_concurrently(
        copy.spark, [partial(copy.store.replace, *table) for table in tables.items()]
    )
    copy.store.publish()
