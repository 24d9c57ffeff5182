"""Tests for initial and incremental loads of the star schema."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SHOP_TABLES,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_shop,
    write_source,
)
from tillhouse.plans.star import DIMENSIONS
from tillhouse.plans.trends import order_totals
from tillhouse.sources.source import Source
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.sql_specs import load_sql_spec
from tillhouse.warehouse.catch_up import warehouse_catch_up
from tillhouse.warehouse.dimensions import LOAD_DATE, dim_customer_load, dim_time_load
from tillhouse.warehouse.increments import (
    dim_customer_upsert,
    dim_product_add_new,
    fact_incremental_append,
)
from tillhouse.warehouse.integrity import warehouse_integrity_check
from tillhouse.warehouse.load import (
    WAREHOUSE_TABLES,
    fill_with_loadable_rows,
    load_warehouse,
)
from tillhouse.warehouse.reports import (
    DASHBOARD_REPORTS,
    refresh_category_sales,
    dashboard_refresh,
)

SENT_AT = "2025-01-03 12:00"

# Synthetic customer records: a new sign-up and an update to an existing customer.
NEW_CUSTOMER = (1, 42, "Di", "Fenn", "999 0000 003", "di@home.example", None, SENT_AT)
CUSTOMER_WITHOUT_ADDRESS = (
    2,
    40,
    "Bo",
    "Reed",
    "999 0000 001",
    "bo@home.example",
    None,
    SENT_AT,
)

POS_FEEDS = {
    "incoming_orders": [
        (3, 40, SENT_AT, 10, 99, False, SENT_AT),
        (4, 42, SENT_AT, 10, 20, False, SENT_AT),
    ],
    "incoming_order_items": [
        (1, 3, 30, 0, "4.00", SENT_AT),
        (2, 3, 30, 3, "4.00", SENT_AT),
        (3, 3, 30, 9, "4.00", SENT_AT),
        (4, 4, 31, 1, "12.50", SENT_AT),
    ],
}


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.mark.parametrize("name", ["product", "branch", "customer", "employee"])
def test_fact_foreign_keys_reference_matching_dimension_rows(
    spark, small_warehouse, name
):
    snapshot = Snapshot(spark, small_warehouse)
    dim_key_pairs = collect_sorted_rows(
        snapshot.read(f"dim_{name}"), f"{name}_key", f"{name}_id"
    )
    assert len(dict(dim_key_pairs)) == len(dim_key_pairs)
    assert min(dim_key_pairs)[0] > 0
    fact_key_pairs = collect_sorted_rows(
        snapshot.read("fact_retail"), f"{name}_key", f"{name}_id"
    )
    assert set(fact_key_pairs) - {(None, None)} <= set(dim_key_pairs)


def test_every_item_is_loaded_or_rejected(spark, small_data, small_warehouse):
    snapshot = Snapshot(spark, small_warehouse)
    actual_counts = dict(
        collect_sorted_rows(snapshot.read("set_aside_items").groupBy("reason").count())
    )
    actual_counts["loaded"] = (
        snapshot.read("fact_retail").select("fact_key").distinct().count()
    )
    outcomes = run_sql(small_data, load_sql_spec("fact_reconciliation")).to_pylist()
    assert actual_counts == {
        row["outcome"]: row["lines"] for row in outcomes if row["lines"]
    }


def test_load_is_idempotent(spark, small_data, small_warehouse):
    before = Snapshot(spark, small_warehouse)
    report_df = load_warehouse(spark, small_data, small_warehouse)
    assert set(collect_sorted_rows(report_df, "status")) == {("skipped",)}
    assert Snapshot(spark, small_warehouse).version == before.version


def test_dashboard_refresh_publishes_all_reports_atomically(
    spark, small_data, small_warehouse, tmp_path
):
    dashboard_refresh(spark, small_warehouse, str(tmp_path))
    snapshot = Snapshot(spark, str(tmp_path))
    assert snapshot.version == 1
    for name in DASHBOARD_REPORTS:
        report = snapshot.read(name).drop("product_key", "branch_key").toArrow()
        spec_name = "unsold_pairs" if name == "unsold_products_by_branch" else name
        assert_same_rows(report, run_sql(small_data, load_sql_spec(spec_name)))


@pytest.mark.parametrize(
    ("more_rows", "problem"),
    [
        ({"retail_order_items": [(1, 99, 1, "1.00")]}, "no_dimension"),
        ({"retail_order_items": [(2, 31, 2, "50000000.00")]}, "bad_value"),
        (
            {"retail_order_items": [(1, 30, 5, "4.00")]},
            "retail_order_items: repeated key",
        ),
        (
            {"retail_products": [(32, 1, None, "1.00")]},
            "retail_products: missing required value",
        ),
    ],
)
def test_invalid_source_publishes_no_warehouse_tables(
    spark, tmp_path, warehouse, more_rows, problem
):
    report_df = load_warehouse(
        spark, write_shop(tmp_path / "source", **more_rows), warehouse
    )
    assert set(collect_sorted_rows(report_df, "status", "row_count", "revenue")) == {
        ("aborted", 0, None)
    }
    snapshot = Snapshot(spark, warehouse)
    assert not set(WAREHOUSE_TABLES) & set(snapshot.tables)
    assert problem in snapshot.notes["load_problems"][0]


def test_dashboard_refresh_counts_unmatched_lines_but_rejects_duplicate_keys(
    spark, tmp_path
):
    reports_dir = str(tmp_path / "reports")
    unmatched_source = write_shop(
        tmp_path / "unresolved", retail_order_items=[(1, 99, 1, "1.00")]
    )
    summary = dashboard_refresh(spark, unmatched_source, reports_dir).toArrow()
    assert_same_rows(
        summary, run_sql(unmatched_source, load_sql_spec("dashboard_refresh"))
    )
    duplicate_key_source = write_shop(
        tmp_path / "repeated", retail_orders=SHOP_TABLES["retail_orders"][:1]
    )
    with pytest.raises(ValueError, match="retail_orders: repeated key"):
        dashboard_refresh(spark, duplicate_key_source, reports_dir)
    assert Snapshot(spark, reports_dir).version == 1


def test_dimension_constraint_violations_are_recorded_without_aborting_load(
    spark, tmp_path, warehouse
):
    source = write_shop(
        tmp_path / "source", retail_products=[(32, 1, "x" * 257, "0.00")]
    )
    assert load_warehouse(spark, source, warehouse).first().status == "loaded"
    violations = Snapshot(spark, warehouse).notes["dimension_breaches"]
    assert (
        violations["dim_product"] == {"name": 1, "price": 1}
        and not violations["dim_customer"]
    )


def test_aborted_load_records_rejected_lines_and_can_be_retried(
    spark, tmp_path, warehouse
):
    invalid_source = write_shop(
        tmp_path / "faulty", retail_order_items=[(1, 99, 1, "1.00")]
    )
    load_warehouse(spark, invalid_source, warehouse)
    rejected_df = Snapshot(spark, warehouse).read("set_aside_items")
    assert collect_sorted_rows(rejected_df, "product_id", "reason") == [
        (99, "no_dimension")
    ]
    report_df = load_warehouse(spark, write_shop(tmp_path / "mended"), warehouse)
    assert ("fact_retail", "loaded", 3, Decimal("24.00")) in collect_sorted_rows(
        report_df
    )
    assert not Snapshot(spark, warehouse).has_rows("set_aside_items")


def test_resumed_load_reuses_existing_surrogate_keys(spark, tmp_path, warehouse):
    source = write_shop(tmp_path / "source")
    partial_draft = Draft(spark, warehouse)
    customers_df = dim_customer_load(spark, source)
    custom_key = 900 - F.col("customer_id")
    partial_draft.replace(
        "dim_customer", customers_df.withColumn("customer_key", custom_key)
    )
    partial_draft.publish()
    partial_draft.replace("fact_retail", spark.range(5))

    statuses = dict(
        collect_sorted_rows(
            load_warehouse(spark, source, warehouse), "table_name", "status"
        )
    )
    assert [table for table, status in statuses.items() if status != "loaded"] == [
        "dim_customer"
    ]
    fact_df = Snapshot(spark, warehouse).read("fact_retail")
    assert collect_sorted_rows(fact_df, "customer_id", "customer_key") == [
        (40, 860),
        (40, 860),
        (41, 859),
    ]


def test_duplicate_id_in_existing_dimension_aborts_load(spark, tmp_path, warehouse):
    source = write_shop(tmp_path / "source")
    customers_df = dim_customer_load(spark, source, warehouse)
    draft = Draft(spark, warehouse)
    draft.append("dim_customer", customers_df)
    draft.publish()
    assert load_warehouse(spark, source, warehouse).first().status == "aborted"


def test_incomplete_date_dimension_aborts_load(spark, tmp_path, warehouse):
    first_order_only = {
        **SHOP_TABLES,
        "retail_orders": SHOP_TABLES["retail_orders"][:1],
    }
    dim_time_load(
        spark, write_source(tmp_path / "earlier", **first_order_only), warehouse
    )
    report_df = load_warehouse(spark, write_shop(tmp_path / "source"), warehouse)
    assert report_df.first().status == "aborted"


def test_date_dimension_has_no_gaps_and_uses_iso_weeks_with_calendar_years(
    spark, tmp_path
):
    assert collect_sorted_rows(
        dim_time_load(spark, write_shop(tmp_path)), "date_key", "year", "week"
    ) == [
        (20241228, 2024, 52),
        (20241229, 2024, 52),
        (20241230, 2024, 1),
        (20241231, 2024, 1),
    ]


def test_incremental_append_preserves_existing_rows_and_retries_rejected_lines(
    spark, tmp_path, warehouse
):
    source = write_shop(
        tmp_path / "source", incoming_customers=[NEW_CUSTOMER], **POS_FEEDS
    )
    load_warehouse(spark, source, warehouse)
    existing_rows = collect_sorted_rows(Snapshot(spark, warehouse).read("fact_retail"))

    appended_df = fact_incremental_append(spark, source, warehouse)
    assert collect_sorted_rows(appended_df, "order_id", "quantity", "employee_id") == [
        (3, 3, None)
    ]
    snapshot = Snapshot(spark, warehouse)
    assert collect_sorted_rows(
        snapshot.read("set_aside_feed_lines"), "line_id", "reason"
    ) == [
        (1, "quantity_not_positive"),
        (4, "no_dimension"),
    ]
    days = [
        day for (day,) in collect_sorted_rows(snapshot.read("dim_time"), "full_date")
    ]
    assert (days[0], days[-1], len(days)) == (date(2024, 12, 28), date(2025, 1, 3), 7)

    dim_customer_upsert(spark, source, warehouse)
    assert collect_sorted_rows(
        fact_incremental_append(spark, source, warehouse), "order_id"
    ) == [(4,)]
    assert fact_incremental_append(spark, source, warehouse).isEmpty()
    fact_rows = collect_sorted_rows(Snapshot(spark, warehouse).read("fact_retail"))
    assert fact_rows[:3] == existing_rows
    assert len({row[0] for row in fact_rows}) == 5
    assert collect_sorted_rows(
        Snapshot(spark, warehouse).read("set_aside_feed_lines"), "line_id"
    ) == [(1,)]


def test_order_resent_with_different_header_is_not_duplicated(
    spark, tmp_path, warehouse
):
    source = write_shop(
        tmp_path / "source",
        incoming_orders=[(2, 40, SENT_AT, 10, 20, False, SENT_AT)],
        incoming_order_items=[(1, 2, 31, 1, "12.50", SENT_AT)],
    )
    fact_incremental_append(spark, source, warehouse)
    totals = collect_sorted_rows(
        order_totals(spark, warehouse), "order_id", "year", "lines"
    )
    assert totals == [(1, 2024, 2), (2, 2024, 2)]


def test_customer_upsert_preserves_keys_and_is_idempotent(spark, tmp_path, warehouse):
    missing_name = (
        3,
        43,
        None,
        "Fenn",
        "999 0000 004",
        "x@home.example",
        None,
        SENT_AT,
    )
    source = write_shop(
        tmp_path / "source",
        incoming_customers=[NEW_CUSTOMER, CUSTOMER_WITHOUT_ADDRESS, missing_name],
    )
    existing_keys = collect_sorted_rows(
        dim_customer_load(spark, source, warehouse), "customer_id", "customer_key"
    )

    upserted_df = dim_customer_upsert(spark, source, warehouse)
    assert collect_sorted_rows(upserted_df, "customer_id", "address", "action") == [
        (40, None, "updated"),
        (41, None, "unchanged"),
        (42, None, "inserted"),
    ]
    assert (
        collect_sorted_rows(upserted_df, "customer_id", "customer_key")[:2]
        == existing_keys
    )
    assert upserted_df.select("customer_key").distinct().count() == 3

    rerun_df = dim_customer_upsert(spark, source, warehouse)
    assert collect_sorted_rows(rerun_df) == [
        (*row[:-1], "unchanged") for row in collect_sorted_rows(upserted_df)
    ]
    quarantined_df = Snapshot(spark, warehouse).read("quarantined_customers")
    assert collect_sorted_rows(quarantined_df, "record_id", "reason") == [
        (3, "first_name_missing")
    ]


def test_report_refresh_writes_only_changed_months_and_is_idempotent(spark, tmp_path):
    source = write_shop(tmp_path / "source", **POS_FEEDS)
    reports_dir = str(tmp_path / "reports")
    first_run_rows = collect_sorted_rows(
        refresh_category_sales(spark, source, reports_dir)
    )
    assert (2025, 1, "Teas", 3, Decimal("12.00"), 1) in first_run_rows
    last_write_dir = Snapshot(spark, reports_dir).tables["category_sales"].folders[-1]
    assert set(
        collect_sorted_rows(spark.read.parquet(last_write_dir), "year", "month")
    ) == {(2025, 1)}
    assert (
        collect_sorted_rows(refresh_category_sales(spark, source, reports_dir))
        == first_run_rows
    )


def test_new_product_sales_load_once_product_is_in_source_and_dimension(
    spark, tmp_path, warehouse
):
    source = write_shop(
        tmp_path / "source",
        product_updates=[
            (1, 32, 3, None, "Atlas", None, SENT_AT),
            (2, 32, None, None, None, "9.00", SENT_AT),
            (3, 33, 3, None, "Atlas", "8.00", SENT_AT),
            (4, 34, 2, None, "Hammer", "8.00", SENT_AT),
            (5, 35, 2, None, "Unpriced saw", None, SENT_AT),
        ],
        incoming_orders=[(3, 40, SENT_AT, 10, 20, False, SENT_AT)],
        incoming_order_items=[(1, 3, 32, 1, "9.00", SENT_AT)],
    )
    copy_dir = str(tmp_path / "copy")
    assert fact_incremental_append(spark, source, warehouse).isEmpty()
    for expected_ids in ([(32,)], []):
        versions_df = dim_product_add_new(spark, source, warehouse, copy_dir=copy_dir)
        assert collect_sorted_rows(versions_df, "product_id") == expected_ids
    assert collect_sorted_rows(
        fact_incremental_append(spark, copy_dir, warehouse), "product_id"
    ) == [(32,)]
    assert warehouse_integrity_check(spark, warehouse).filter("bad_rows > 0").isEmpty()


def test_initial_load_has_no_constraint_violations(spark, small_data):
    violation_counts = collect_sorted_rows(
        warehouse_integrity_check(spark, small_data), "table_name", "bad_rows"
    )
    assert set(violation_counts) == {(table, 0) for table in WAREHOUSE_TABLES}


def test_integrity_check_counts_each_violation_type(spark, tmp_path, warehouse):
    load_warehouse(spark, write_shop(tmp_path / "source"), warehouse)
    draft = Draft(spark, warehouse)

    def append_modified_row(table: str, **overrides) -> None:
        override_cols = {name: F.lit(value) for name, value in overrides.items()}
        draft.append(table, draft.read(table).limit(1).withColumns(override_cols))

    append_modified_row("dim_product", product_key=77, price=0)
    append_modified_row(
        "dim_customer", customer_key=77, customer_id=77, phone="9" * 31, email=None
    )
    append_modified_row("fact_retail", order_id=77, branch_key=77, line_total=77)
    draft.publish()
    assert collect_sorted_rows(
        warehouse_integrity_check(spark, warehouse).filter("bad_rows > 0")
    ) == [
        ("dim_customer", "email", "missing", 1),
        ("dim_customer", "phone", "too_long", 1),
        ("dim_product", "price", "not_positive", 1),
        ("dim_product", "valid_to", "broken_history", 1),
        ("fact_retail", "branch_key", "no_parent", 1),
        ("fact_retail", "fact_key", "repeated", 1),
        ("fact_retail", "line_total", "miscalculated", 1),
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_catch_up_matches_full_reload_of_updated_source(
    spark, request, tmp_path, warehouse, data
):
    source = request.getfixturevalue(data)
    copy_dir = str(tmp_path / "copy")
    rows_added = dict(
        collect_sorted_rows(
            warehouse_catch_up(spark, source, copy_dir, warehouse, run_date=LOAD_DATE)
        )
    )
    assert rows_added["fact_retail"] > 0 and rows_added["dim_customer"] > 0

    incremental = Snapshot(spark, warehouse)
    full_reload = Draft(spark, str(tmp_path / "reloaded"))
    fill_with_loadable_rows(full_reload, Source(spark, copy_dir), LOAD_DATE)
    surrogate_key_cols = [f"{name}_key" for name in ("fact", *DIMENSIONS)]
    for table in WAREHOUSE_TABLES:
        expected = collect_sorted_rows(
            full_reload.read(table).drop(*surrogate_key_cols)
        )
        assert (
            collect_sorted_rows(incremental.read(table).drop(*surrogate_key_cols))
            == expected
        ), table
    assert set(
        collect_sorted_rows(
            warehouse_catch_up(spark, source, copy_dir, warehouse), "rows_added"
        )
    ) == {(0,)}
