"""Tests for SCD Type 2 tracking of product categories."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, write_shop
from tillhouse.intake.products import product_updates_apply
from tillhouse.plans.questions import category_sales_by_month, unsold_products_by_branch
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Draft, Snapshot
from tillhouse.warehouse.dimensions import LOAD_DATE
from tillhouse.warehouse.history import (
    MERGE_DATE,
    CategoryChange,
    product_change_detection,
    product_scd2_merge,
    reclassify_product,
)
from tillhouse.warehouse.increments import dim_product_add_new
from tillhouse.warehouse.load import load_warehouse
from tillhouse.warehouse.versions import find_invalid_versions, replay_product_history

UPDATES = [
    (1, 30, 3, None, None, "5.00", "2025-02-01 09:00"),
    (2, 31, None, None, "Big hammer", None, "2025-02-02 09:00"),
    (3, 32, 1, None, "New tea", "2.00", "2025-02-03 09:00"),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("source"), product_updates=UPDATES)


@pytest.fixture(scope="module")
def before(spark, source, tmp_path_factory) -> Snapshot:
    """Load the warehouse, publish an SCD2 merge and return the pre-merge snapshot."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(spark, source, warehouse_dir)
    initial_snapshot = Snapshot(spark, warehouse_dir)
    product_scd2_merge(spark, source, warehouse_dir)
    return initial_snapshot


def test_only_category_change_creates_new_version(spark, before):
    versions_df = Snapshot(spark, before.root).read("dim_product")
    assert collect_sorted_rows(versions_df.drop("product_key", "category_id")) == [
        (30, "Books", "Green tea", Decimal("5.00"), MERGE_DATE, None, True),
        (30, "Teas", "Green tea", Decimal("4.00"), LOAD_DATE, MERGE_DATE, False),
        (31, "Tools", "Hammer", Decimal("12.50"), LOAD_DATE, None, True),
    ]


def test_merge_preserves_surrogate_keys_and_fact_table(spark, before):
    after = Snapshot(spark, before.root)
    key_cols = ("product_key", "product_id", "valid_from")
    merged_rows = collect_sorted_rows(after.read("dim_product"), *key_cols)
    assert merged_rows[:2] == collect_sorted_rows(before.read("dim_product"), *key_cols)
    assert len({key for key, _, _ in merged_rows}) == 3
    assert after.tables["fact_retail"] == before.tables["fact_retail"]
    sales_df = category_sales_by_month(spark, after.root)
    assert collect_sorted_rows(sales_df, "category_name") == [("Teas",), ("Tools",)]


def test_merge_is_idempotent(spark, source, before):
    assert Snapshot(spark, before.root).notes["last_product_merge"]["reclassified"] == 1
    assert product_scd2_merge(spark, source, before.root).count() == 3
    assert Snapshot(spark, before.root).notes["last_product_merge"]["reclassified"] == 0


def test_change_detection_after_merge_reports_only_untracked_and_new(
    spark, source, before
):
    changes_df = product_change_detection(spark, source, before.root)
    assert collect_sorted_rows(changes_df, "product_id", "change") == [
        (31, "untracked"),
        (32, "new"),
    ]


def test_new_version_is_unsold_in_all_branches_unless_current_only(spark, before):
    pair_cols = ("product_id", "branch_id")
    all_versions_df = unsold_products_by_branch(spark, before.root)
    assert collect_sorted_rows(all_versions_df, *pair_cols) == [
        (30, 10),
        (30, 11),
        (31, 11),
    ]
    current_only_df = unsold_products_by_branch(spark, before.root, current_only=True)
    assert collect_sorted_rows(current_only_df, *pair_cols) == [(31, 11)]


def test_merge_rejects_date_before_valid_from(spark, source):
    with pytest.raises(ValueError, match="cannot merge"):
        product_scd2_merge(spark, source, merge_date=date(2024, 6, 1))


def test_reclassify_updates_working_copy_and_dimension(spark, source, tmp_path):
    working_copy = WorkingCopy(spark, source, str(tmp_path / "copy"))
    warehouse = Draft(spark, str(tmp_path / "warehouse"))
    assert reclassify_product(
        working_copy, warehouse, MERGE_DATE, 31, 3
    ) == CategoryChange(31, 2, 3)
    assert reclassify_product(working_copy, warehouse, MERGE_DATE, 31, 99) is None
    category_cols = ("product_id", "category_id")
    assert collect_sorted_rows(
        Source(spark, working_copy.store.root).products, *category_cols
    ) == [(30, 1), (31, 3)]
    assert collect_sorted_rows(Source(spark, source).products, *category_cols) == [
        (30, 1),
        (31, 2),
    ]
    versions_df = Snapshot(spark, warehouse.root).read("dim_product")
    assert collect_sorted_rows(versions_df.filter("is_current"), *category_cols) == [
        (30, 1),
        (31, 3),
    ]


def test_reapplying_updates_preserves_manual_reclassification(spark, source, tmp_path):
    copy_dir = str(tmp_path / "copy")
    warehouse_dir = str(tmp_path / "warehouse")
    product_updates_apply(spark, source, copy_dir)
    reclassify_product(
        WorkingCopy(spark, source, copy_dir),
        Draft(spark, warehouse_dir),
        MERGE_DATE,
        30,
        2,
    )
    product_updates_apply(spark, source, copy_dir)
    current_df = product_scd2_merge(spark, copy_dir, warehouse_dir).filter("is_current")
    assert collect_sorted_rows(current_df, "product_id", "category_id") == [
        (30, 2),
        (31, 2),
    ]


def test_late_arriving_update_does_not_overwrite_newer_values(spark, source, tmp_path):
    product_updates_apply(spark, source, str(tmp_path / "copy"))
    late_update = (4, 30, None, None, "Jade tea", "4.50", "2025-01-15 09:00")
    later_source = write_shop(
        tmp_path / "later", product_updates=[*UPDATES, late_update]
    )
    products_df = product_updates_apply(spark, later_source, str(tmp_path / "copy"))
    assert collect_sorted_rows(products_df)[0] == (
        30,
        3,
        "Jade tea",
        Decimal("5.00"),
        1,
    )


def test_replay_starts_from_warehouse_state_when_source_has_changed(
    spark, source, tmp_path
):
    copy_dir = str(tmp_path / "copy")
    warehouse_dir = str(tmp_path / "warehouse")
    dim_product_add_new(spark, source, warehouse_dir)
    product_updates_apply(spark, source, copy_dir)
    replayed_df = replay_product_history(spark, copy_dir, warehouse_dir)
    assert collect_sorted_rows(
        replayed_df, "product_id", "category_id", "valid_from"
    ) == [
        (30, 1, LOAD_DATE),
        (30, 3, date(2025, 2, 2)),
        (31, 2, LOAD_DATE),
        (32, 1, MERGE_DATE),
    ]


def test_replay_preserves_keys_referenced_by_fact_table(spark, source, tmp_path):
    load_warehouse(spark, source, str(tmp_path))
    sales_before = collect_sorted_rows(category_sales_by_month(spark, str(tmp_path)))
    replayed_df = replay_product_history(spark, source, str(tmp_path))
    assert (30, 3, date(2025, 2, 2)) in collect_sorted_rows(
        replayed_df, "product_id", "category_id", "valid_from"
    )
    assert (
        collect_sorted_rows(category_sales_by_month(spark, str(tmp_path)))
        == sales_before
    )


def test_replay_raises_if_existing_version_would_be_dropped(spark, source, before):
    with pytest.raises(ValueError, match="product 30"):
        replay_product_history(spark, source, before.root)


def test_detects_overlapping_and_multiple_current_versions(spark, before):
    versions_df = Snapshot(spark, before.root).read("dim_product")
    assert find_invalid_versions(versions_df).isEmpty()
    assert (
        find_invalid_versions(versions_df.withColumn("is_current", F.lit(True))).count()
        == 1
    )
    assert (
        find_invalid_versions(
            versions_df.withColumn("valid_to", F.date_add("valid_to", 1))
        ).count()
        == 1
    )
