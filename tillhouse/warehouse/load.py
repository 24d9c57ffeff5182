"""Initial warehouse load, safe to rerun after any interruption."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, sum_amounts
from tillhouse.operators.conflicts import find_duplicate_keys
from tillhouse.operators.stack import union_all
from tillhouse.plans.star import DIMENSIONS, WarehouseStar
from tillhouse.quality.constraints import count_schema_violations
from tillhouse.session import run_concurrently
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.dimensions import (
    DIMENSION_TABLES,
    LOAD_DATE,
    note_breaches,
    open_warehouse,
    write_dimensions,
)
from tillhouse.warehouse.fact import (
    FACT_TABLE,
    REJECTION_REASONS,
    QUARANTINE_TABLE,
    resolve_item_keys,
    write_fact,
)

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = (*DIMENSION_TABLES, FACT_TABLE)
ABORTED = "aborted"


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Atomically load the star schema into `warehouse_dir` (scratch space by default).

    Returns each table's `status` and published `row_count`, plus the published `revenue` for the
    fact table. See `load_empty_tables` for the statuses.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    statuses = load_empty_tables(warehouse, Source(spark, source_dir), load_date)
    return build_load_report(Snapshot(spark, warehouse.root), statuses)


def load_retail_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Load the fact table and any empty dimensions, and return the fact rows.

    If any line is rejected, the fact table is not published, but the valid rows are still returned.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    load_empty_tables(warehouse, Source(spark, source_dir), load_date)
    return warehouse.read(FACT_TABLE)


def load_empty_tables(
    warehouse: Draft, source: Source, load_date: date
) -> dict[str, str]:
    """Load and publish the empty tables ('loaded'), leaving the others unchanged ('skipped').

    If validation fails, every table is 'aborted' and none is published. Errors are logged and
    recorded under `load_problems`, and the rejected lines are available in `set_aside_items`.
    """
    empty_tables = _find_empty_tables(warehouse)
    if empty_tables:
        write = partial(_write, warehouse, source, empty_tables, load_date)
        source_errors, _ = run_concurrently(
            source.spark, [partial(source_problems, source), write]
        )
        errors = [*source_errors, *_validate_warehouse(warehouse, empty_tables)]
        warehouse.notes["load_problems"] = errors
        if errors:
            log.error("load of %s aborted: %s", warehouse.root, "; ".join(errors))
            warehouse.publish(
                only=[QUARANTINE_TABLE] if FACT_TABLE in empty_tables else []
            )
            return dict.fromkeys(WAREHOUSE_TABLES, ABORTED)
        warehouse.publish()
    return {
        table: "loaded" if table in empty_tables else "skipped"
        for table in WAREHOUSE_TABLES
    }


def fill_with_loadable_rows(warehouse: Draft, source: Source, load_date: date) -> None:
    """Like `load_empty_tables`, but quarantine rejected lines without aborting the load."""
    if empty_tables := _find_empty_tables(warehouse):
        _write(warehouse, source, empty_tables, load_date)
        warehouse.publish()


def build_load_report(snapshot: Snapshot, statuses: dict[str, str]) -> DataFrame:
    def summarize_table(table: str) -> DataFrame:
        exists = table in snapshot
        df = snapshot.read(table) if exists else snapshot.spark.range(0)
        revenue = (
            sum_amounts("line_total")
            if exists and table == FACT_TABLE
            else F.lit(None).cast(TOTAL_TYPE)
        )
        return df.agg(
            F.lit(table).alias("table_name"),
            F.lit(statuses[table]).alias("status"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue"),
        )

    return union_all(map(summarize_table, statuses))


def _find_empty_tables(warehouse: Snapshot) -> list[str]:
    return [table for table in WAREHOUSE_TABLES if not warehouse.has_rows(table)]


def _write(
    warehouse: Draft, source: Source, tables: Sequence[str], load_date: date
) -> None:
    write_dimensions(
        warehouse, source, [table for table in tables if table != FACT_TABLE], load_date
    )
    steps = [partial(note_breaches, warehouse, tables)]
    if FACT_TABLE in tables:
        # The fact table stores only the date, so drop the time component before the shuffle.
        orders = source.orders.withColumn(
            "order_timestamp", F.col("order_timestamp").cast("date")
        )
        resolved_items = resolve_item_keys(
            source.order_items, orders, WarehouseStar(warehouse)
        )
        steps.append(partial(write_fact, warehouse, resolved_items))
    run_concurrently(source.spark, steps)


def source_problems(source: Source) -> list[str]:
    """Return error messages for duplicate keys and missing required values in the source tables."""
    violations = count_schema_violations(source).collect()
    return [
        f"{table}: {violation} ({count} found)"
        for table, violation, count in violations
    ]


def _validate_warehouse(warehouse: Draft, written_tables: Sequence[str]) -> list[str]:
    star = WarehouseStar(warehouse)
    current_ids = union_all(
        star.current(name).select(
            F.lit(f"dim_{name}: id with several current rows").alias("problem"),
            F.col(f"{name}_id").alias("id"),
        )
        for name in DIMENSIONS
    )
    violations = [find_duplicate_keys(current_ids, ["problem", "id"]).select("problem")]
    if FACT_TABLE in written_tables:
        rejected_df = warehouse.read(QUARANTINE_TABLE).filter(
            F.col("reason").isin(*REJECTION_REASONS)
        )
        violations.append(
            rejected_df.select(
                F.concat(F.lit(f"{FACT_TABLE}: "), "reason").alias("problem")
            )
        )
    if (FACT_TABLE in written_tables) != ("dim_time" in written_tables):
        date_keys = warehouse.read(FACT_TABLE).select("date_key").distinct()
        unmatched_keys = date_keys.join(
            warehouse.read("dim_time"), "date_key", "left_anti"
        )
        violations.append(
            unmatched_keys.select(
                F.lit(f"{FACT_TABLE}: day outside dim_time").alias("problem")
            )
        )
    counts = union_all(violations).groupBy("problem").count().collect()
    errors = sorted(f"{problem} ({count} found)" for problem, count in counts)
    return errors if warehouse.has_rows("dim_time") else ["no order is dated", *errors]
