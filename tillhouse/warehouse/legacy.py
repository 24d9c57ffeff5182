"""Migrate a legacy file-based warehouse whose constraints were never enforced.

Reloading from the source would lose its surrogate keys and product history, so it is imported as
is, excluding rows that violate the schema. The legacy directory contains `legacy_dim_product`,
`legacy_fact_retail`, and the four other dimensions combined in `legacy_dimensions`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, amount_or_zero
from tillhouse.functions.rules import any_of, count_or_zero, first_matching_label
from tillhouse.operators.conflicts import find_duplicate_keys
from tillhouse.operators.ordered import with_preceding_aggregates
from tillhouse.operators.references import known, lookup_parents
from tillhouse.operators.stack import union_all
from tillhouse.plans.star import DIMENSIONS
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.dimensions import DIMENSION_TABLES, open_warehouse
from tillhouse.warehouse.fact import (
    FACT_TABLE,
    FACT_COLUMNS,
    QUARANTINE_TABLE,
    QUARANTINE_COLUMNS,
)
from tillhouse.warehouse.history import PRODUCT_TABLE
from tillhouse.warehouse.integrity import table_rules
from tillhouse.warehouse.load import WAREHOUSE_TABLES

IMPORTED = "imported"
QUARANTINED_VERSIONS_TABLE = "set_aside_product_versions"

_PERSON_NAME_DDL = "first_name string, last_name string"
# Table name -> (key column, DDL for the remaining columns).
_STORED_COLUMNS = {
    "dim_time": (
        "date_key",
        "full_date date, week int, month int, year int, quarter int",
    ),
    "dim_employee": (
        "employee_key",
        f"employee_id long, {_PERSON_NAME_DDL}, email string",
    ),
    "dim_branch": (
        "branch_key",
        "branch_id long, city string, region_id long, region_name string",
    ),
    "dim_customer": (
        "customer_key",
        f"customer_id long, {_PERSON_NAME_DDL}, phone string, email string, address string",
    ),
    PRODUCT_TABLE: (
        "product_key",
        "product_id long, category_id long, category_name string, name string, "
        "price decimal(10,2), valid_from date, valid_to date, is_current boolean",
    ),
    FACT_TABLE: (
        "fact_key",
        "date_key long, product_key long, branch_key long, customer_key long, employee_key long, "
        "order_id long, quantity int, unit_price decimal(10,2), line_total decimal(10,2)",
    ),
}


def warehouse_import(
    spark: SparkSession, stored_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically import the valid rows of all six legacy star schema tables, preserving their keys.

    Rejected rows go to `quarantined_<table>` as 'copy' (exact duplicate), 'key_conflict' (same key
    as a different row), 'bad_value', or 'orphan' (references a dimension row that was not
    imported). A sale whose rep was not imported is kept with a null `employee_key`. A previously
    imported warehouse is left unchanged; one populated any other way raises `ValueError`.

    Returns `row_count` per table and outcome, plus `revenue` and `without_rep` for the fact table.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if f"quarantined_{FACT_TABLE}" not in warehouse:
        if any(map(warehouse.has_rows, WAREHOUSE_TABLES)):
            raise ValueError(
                f"{warehouse.root} has rows already, whose keys could clash"
            )
        import_table = partial(_import_table, warehouse, stored_dir)
        run_concurrently(
            spark, [partial(import_table, table) for table in DIMENSION_TABLES]
        )
        import_table(FACT_TABLE)
        empty_df = warehouse.read(FACT_TABLE).limit(0).withColumn("reason", F.lit(""))
        warehouse.replace(QUARANTINE_TABLE, empty_df.select(QUARANTINE_COLUMNS))
        warehouse.publish()
    snapshot = Snapshot(spark, warehouse.root)
    return union_all(
        _summarize_import_outcomes(snapshot, table) for table in WAREHOUSE_TABLES
    )


def product_history_repair(
    spark: SparkSession, stored_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair the SCD2 product history so ranges are contiguous and only the latest is current.

    Reads the history from `warehouse_dir`, falling back to `stored_dir`, and publishes it with the
    same keys unless the warehouse already has a valid copy. Exact duplicates are removed. Rows with
    a conflicting key or a null `product_id` or `valid_from` are quarantined.
    Returns the versions, with `repaired` flagging those that changed.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    is_new = PRODUCT_TABLE not in warehouse
    history = (
        _read_stored(spark, stored_dir, PRODUCT_TABLE)
        if is_new
        else warehouse.read(PRODUCT_TABLE)
    )
    rejection_rules = {"key_conflict": F.col("conflicts")} | {
        f"{name}_missing": F.col(name).isNull() for name in ("product_id", "valid_from")
    }
    flagged_df = _deduplicate_and_flag_conflicts(history).withColumn(
        "reason", first_matching_label(rejection_rules)
    )
    newest_first = [F.desc("valid_from"), F.desc("product_key")]
    versions = with_preceding_aggregates(
        flagged_df.filter("reason IS NULL"),
        ["product_id"],
        newest_first,
        latest={"next_start": F.col("valid_from")},
    )
    expected_values = {
        "valid_to": F.col("next_start"),
        "is_current": F.col("next_start").isNull(),
    }
    needs_repair = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in expected_values.items()
    )
    versions = versions.withColumns({"repaired": needs_repair, **expected_values})

    quarantined_df = flagged_df.filter("reason IS NOT NULL").select(
        *history.columns, "reason"
    )
    if (
        is_new
        or not quarantined_df.isEmpty()
        or not versions.filter("repaired OR copies > 1").isEmpty()
    ):
        warehouse.replace(PRODUCT_TABLE, versions.select(history.columns))
        warehouse.append(QUARANTINED_VERSIONS_TABLE, quarantined_df)
        warehouse.publish()
    return versions.select(
        "product_key",
        "product_id",
        "category_id",
        "valid_from",
        *expected_values,
        "repaired",
    )


def _read_stored(spark: SparkSession, stored_dir: str, table: str) -> DataFrame:
    """Read one of the six legacy tables, with its key as the first column."""
    key, columns_ddl = _STORED_COLUMNS[table]
    if table in (PRODUCT_TABLE, FACT_TABLE):
        reader = spark.read.schema(f"{key} long, {columns_ddl}")
        return reader.parquet(f"{stored_dir}/legacy_{table}.parquet")
    return (
        spark.read.schema(f"member_key long, table_name string, {columns_ddl}")
        .parquet(f"{stored_dir}/legacy_dimensions.parquet")
        .filter(F.col("table_name") == f"legacy_{table}")
        .drop("table_name")
        .withColumnRenamed("member_key", key)
    )


def _deduplicate_and_flag_conflicts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a `copies` count and a `conflicts` flag for keys still shared."""
    key = df.columns[0]
    deduplicated_df = materialize(
        df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    )
    duplicate_keys = materialize(find_duplicate_keys(deduplicated_df, [key]))
    joined_df = deduplicated_df.join(duplicate_keys, key, "left")
    return joined_df.select(
        *deduplicated_df.columns, F.col("count").isNotNull().alias("conflicts")
    )


def _import_table(warehouse: Draft, stored_dir: str, table: str) -> None:
    legacy_df = _read_stored(warehouse.spark, stored_dir, table)
    df, columns = _deduplicate_and_flag_conflicts(legacy_df), legacy_df.columns
    rejection_rules = {
        "key_conflict": F.col("conflicts"),
        "bad_value": any_of(rule.broken for rule in table_rules(table, columns).values),
    }
    if table == FACT_TABLE:
        df, columns = (
            lookup_parents(df, date_key=warehouse.read("dim_time")),
            FACT_COLUMNS,
        )
        for name in DIMENSIONS:
            id_lookup = warehouse.read(f"dim_{name}").select(
                f"{name}_key", f"{name}_id"
            )
            df = df.join(id_lookup, f"{name}_key", "left")
        orphan_conditions = [
            F.col(f"{name}_id").isNull() for name in ("product", "branch", "customer")
        ]
        rejection_rules["orphan"] = any_of([~known("date_key"), *orphan_conditions])
    outcome_counts = F.create_map(
        first_matching_label(rejection_rules, IMPORTED),
        F.lit(1),
        F.lit("copy"),
        F.col("copies") - 1,
    )
    df = df.select("*", F.explode(outcome_counts).alias("outcome", "row_count")).filter(
        "row_count > 0"
    )
    is_imported = F.col("outcome") == IMPORTED
    quarantine_table = f"quarantined_{table}"
    if table == FACT_TABLE:
        keep_employee_key = ~is_imported | F.col("employee_id").isNotNull()
        df = df.withColumn(
            "employee_key", F.when(keep_employee_key, F.col("employee_key"))
        )
    warehouse.replace_routed(
        df.withColumn("table", F.when(is_imported, table).otherwise(quarantine_table)),
        "table",
        {
            table: columns,
            quarantine_table: [*legacy_df.columns, "outcome", "row_count"],
        },
    )


def _summarize_import_outcomes(snapshot: Snapshot, table: str) -> DataFrame:
    quarantined_df = snapshot.read(f"quarantined_{table}")
    imported_df = snapshot.read(table)
    row_count = F.col("row_count")
    imported_df = imported_df.withColumns(
        {"outcome": F.lit(IMPORTED), "row_count": F.lit(1)}
    )
    revenue = F.lit(None).cast(TOTAL_TYPE)
    without_rep = F.lit(None).cast("bigint")
    if table == FACT_TABLE:
        revenue = amount_or_zero(F.sum(row_count * F.col("line_total")))
        without_rep = count_or_zero(
            F.sum(F.when(F.col("employee_key").isNull(), row_count))
        )
    return (
        quarantined_df.union(imported_df.select(quarantined_df.columns))
        .groupBy(F.lit(f"legacy_{table}").alias("table_name"), "outcome")
        .agg(
            F.sum(row_count).alias("row_count"),
            revenue.alias("revenue"),
            without_rep.alias("without_rep"),
        )
    )
