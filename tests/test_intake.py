"""Tests for how the intake jobs store, quarantine and publish records."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows, write_shop
from tillhouse.intake.deletes import (
    branch_delete_restrict,
    delete_by_id,
    employee_delete_set_null,
    order_delete_cascade,
)
from tillhouse.intake.inserts import (
    customer_insert_ignore,
    order_intake,
    order_items_insert_ignore,
)
from tillhouse.intake.products import product_updates_apply
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sources.store import Snapshot

SENT_AT = "2025-01-03 12:00"


@pytest.fixture
def copy(tmp_path) -> str:
    return str(tmp_path / "copy")


@pytest.mark.parametrize(
    "job",
    [
        customer_insert_ignore,
        order_items_insert_ignore,
        order_intake,
        product_updates_apply,
    ],
)
def test_intake_job_is_idempotent(spark, awkward_data, copy, job):
    job(spark, awkward_data, copy)
    first = Snapshot(spark, copy)
    job(spark, awkward_data, copy)
    second = Snapshot(spark, copy)
    assert any(
        first.has_rows(table)
        for table in first.tables
        if table.startswith("quarantined")
    )
    for table in second.tables:
        if second.tables[table] != first.tables[table]:
            assert collect_sorted_rows(second.read(table)) == collect_sorted_rows(
                first.read(table)
            ), table


def test_order_is_inserted_or_quarantined_atomically(spark, tmp_path, copy):
    source = write_shop(
        tmp_path / "source",
        incoming_orders=[
            (1, 40, SENT_AT, 10, 20, False, SENT_AT),
            (3, 40, None, 10, None, True, SENT_AT),
            (4, 40, SENT_AT, 10, 99, False, SENT_AT),
            (5, 41, SENT_AT, 11, 20, False, SENT_AT),
        ],
        incoming_order_items=[
            (2, 3, 30, 9, "4.00", SENT_AT),
            (1, 3, 30, 2, "4.00", SENT_AT),
            (3, 5, 30, 1, "4.00", SENT_AT),
            (4, 5, 99, 1, "4.00", SENT_AT),
            (5, 6, 30, 1, "4.00", SENT_AT),
        ],
    )
    order_intake(spark, source, copy)
    snapshot = Snapshot(spark, copy)
    assert snapshot.version == 1
    assert collect_sorted_rows(snapshot.read("retail_orders"), "order_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        snapshot.read("retail_order_items").filter("order_id > 2"), "quantity"
    ) == [(2,)]
    assert collect_sorted_rows(
        snapshot.read("quarantined_orders"), "order_id", "reason"
    ) == [
        (1, "present"),
        (4, "bad_employee"),
        (5, "bad_line"),
    ]
    assert collect_sorted_rows(
        snapshot.read("quarantined_items"), "line_id", "reason"
    ) == [
        (3, "order_bad_line"),
        (4, "unknown_product"),
        (5, "no_order"),
    ]
    assert Source(spark, source).orders.count() == 2


def test_order_is_accepted_after_customer_is_inserted(spark, tmp_path, copy):
    source = write_shop(
        tmp_path / "source",
        # Synthetic customer sign-up.
        incoming_customers=[
            (1, 42, "Di", "Fenn", "999 0000 003", "di@home.example", None, SENT_AT)
        ],
        incoming_orders=[(3, 42, SENT_AT, 10, 20, False, SENT_AT)],
    )
    assert order_intake(spark, source, copy).first().status == "bad_order"
    customer_insert_ignore(spark, source, copy)
    assert order_intake(spark, source, copy).first().status == "inserted"


def test_order_delete_cascades_to_items(spark, tmp_path, copy):
    order_delete_cascade(
        spark, write_shop(tmp_path / "source"), copy, before=date(2024, 12, 31)
    )
    after = Source(spark, copy)
    assert after.store.version == 1
    assert (
        collect_sorted_rows(after.orders, "order_id")
        == collect_sorted_rows(after.order_items, "order_id")
        == [(2,)]
    )


def test_branch_and_employee_deletes_set_foreign_keys_to_null(spark, tmp_path, copy):
    source = write_shop(
        tmp_path / "source",
        retail_branches=[(12, "Corwick", 1)],
        # Synthetic employee record.
        retail_employees=[(21, "Ed", "Moss", "ed@staff.example", 12)],
        retail_orders=[(3, 40, "2024-12-29 10:00", 10, 21)],
    )
    assert (12, "deleted", 0, 1) in collect_sorted_rows(
        branch_delete_restrict(spark, source, copy)
    )
    after = Source(spark, copy)
    assert collect_sorted_rows(after.branches, "branch_id") == [(10,), (11,)]
    assert collect_sorted_rows(after.employees, "employee_id", "branch_id") == [
        (20, 10),
        (21, None),
    ]

    orders_df = employee_delete_set_null(spark, source, copy)
    assert collect_sorted_rows(orders_df, "order_id", "employee_id") == [
        (1, 20),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(Source(spark, copy).employees, "employee_id") == [(20,)]


def test_order_accepted_on_retry_is_removed_from_quarantine(spark, tmp_path, copy):
    source = write_shop(
        tmp_path / "source",
        # Synthetic customer sign-up.
        incoming_customers=[
            (1, 42, "Di", "Fenn", "999 0000 003", "di@home.example", None, SENT_AT)
        ],
        incoming_orders=[
            (order_id, 39 + order_id, SENT_AT, 10, 20, False, SENT_AT)
            for order_id in (3, 4)
        ],
        incoming_order_items=[
            (order_id, order_id, 30, 1, "4.00", SENT_AT) for order_id in (3, 4)
        ],
    )
    for job in (order_intake, customer_insert_ignore, order_intake):
        job(spark, source, copy)
    for quarantine_table in ("quarantined_orders", "quarantined_items"):
        assert collect_sorted_rows(
            Snapshot(spark, copy).read(quarantine_table), "order_id"
        ) == [(4,)]


def test_delete_by_id_applies_on_delete_rules_and_is_idempotent(spark, tmp_path, copy):
    source = write_shop(tmp_path / "source")
    expected = [
        ("retail_branches", 10, "deleted", 1),
        ("retail_customers", 40, "deleted", 0),
        ("retail_customers", 41, "refused", 1),
        ("retail_orders", 1, "deleted", 2),
        ("retail_orders", 9, "absent", 0),
    ]

    def delete_rows(rows):
        requests_df = spark.createDataFrame(
            [row[:2] for row in rows], "table_name string, id long"
        )
        return collect_sorted_rows(
            delete_by_id(WorkingCopy(spark, source, copy), requests_df)
        )

    assert delete_rows([*expected, expected[0], ("retail_orders", None)]) == expected
    after = Source(spark, copy)
    assert (
        collect_sorted_rows(after.order_items, "order_id")
        == collect_sorted_rows(after.orders, "order_id")
        == [(2,)]
    )
    assert collect_sorted_rows(after.customers, "customer_id") == [(41,)]
    assert collect_sorted_rows(after.employees, "employee_id", "branch_id") == [
        (20, None)
    ]
    assert {row[2] for row in delete_rows(expected)} == {"absent", "refused"}
    with pytest.raises(ValueError, match="retail_order_items"):
        delete_rows([("retail_order_items", 1)])
