"""Tests for importing a legacy warehouse and repairing its product history."""

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillhouse.plans.questions import revenue_by_branch
from tillhouse.sources.store import Snapshot
from tillhouse.sql_specs import load_sql_spec
from tillhouse.warehouse.legacy import product_history_repair, warehouse_import
from tillhouse.warehouse.load import WAREHOUSE_TABLES
from tillhouse.warehouse.versions import find_invalid_versions


def test_import_preserves_keys_and_supports_queries(
    spark, medium_data, small_warehouse, tmp_path
):
    warehouse_dir = str(tmp_path)
    report_df = warehouse_import(spark, medium_data, warehouse_dir)
    assert_same_rows(
        report_df.toArrow(), run_sql(medium_data, load_sql_spec("warehouse_import"))
    )

    imported = Snapshot(spark, warehouse_dir)
    loaded = Snapshot(spark, small_warehouse)
    for table in WAREHOUSE_TABLES:
        assert imported.read(table).columns == loaded.read(table).columns
    imported_fact_df = imported.read("fact_retail")
    legacy_fact_df = spark.read.parquet(f"{medium_data}/legacy_fact_retail.parquet")
    assert imported_fact_df.join(
        legacy_fact_df, ["fact_key", "product_key", "line_total"], "left_anti"
    ).isEmpty()
    [(revenue,)] = collect_sorted_rows(
        report_df.filter("outcome = 'imported' AND revenue > 0"), "revenue"
    )
    assert (
        sum(row.revenue for row in revenue_by_branch(spark, warehouse_dir).collect())
        == revenue
    )

    assert collect_sorted_rows(
        warehouse_import(spark, medium_data, warehouse_dir)
    ) == collect_sorted_rows(report_df)
    assert Snapshot(spark, warehouse_dir).version == 1


def test_import_rejects_already_loaded_warehouse(spark, small_data, small_warehouse):
    with pytest.raises(ValueError, match="has rows already"):
        warehouse_import(spark, small_data, small_warehouse)


def test_history_repair_produces_valid_versions_and_is_idempotent(
    shuffling_spark, medium_data, tmp_path
):
    repaired_df = product_history_repair(shuffling_spark, medium_data, str(tmp_path))
    assert_same_rows(
        repaired_df.toArrow(),
        run_sql(medium_data, load_sql_spec("product_history_repair")),
    )
    assert not repaired_df.filter("repaired").isEmpty()
    rerun_df = product_history_repair(shuffling_spark, medium_data, str(tmp_path))
    assert collect_sorted_rows(rerun_df) == [
        (*row[:-1], False) for row in collect_sorted_rows(repaired_df)
    ]
    snapshot = Snapshot(shuffling_spark, str(tmp_path))
    assert snapshot.version == 1 and snapshot.has_rows("set_aside_product_versions")
    assert find_invalid_versions(snapshot.read("dim_product")).isEmpty()
