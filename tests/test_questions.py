"""Example-based tests for the business queries and their options."""

from decimal import Decimal

from tests.support import collect_sorted_rows, write_shop
from tillhouse.plans import dashboard, questions, trends


def test_monthly_category_sales(spark, tmp_path):
    assert collect_sorted_rows(
        questions.category_sales_by_month(spark, write_shop(tmp_path))
    ) == [
        (2024, 12, "Teas", 3, Decimal("11.50")),
        (2024, 12, "Tools", 1, Decimal("12.50")),
    ]


def test_weekly_avg_groups_year_end_with_first_week_of_same_year(spark, tmp_path):
    source_dir = write_shop(
        tmp_path,
        retail_orders=[(3, 40, "2024-01-02 09:00", 10, 20)],
        retail_order_items=[(3, 30, 1, "4.50")],
    )
    assert collect_sorted_rows(questions.weekly_avg_order_value(spark, source_dir)) == [
        (2024, 1, "2024-W01", 4.0),
        (2024, 52, "2024-W52", 20.5),
    ]
    trend = trends.weekly_order_value_trend(spark, source_dir, weeks=1)
    assert collect_sorted_rows(trend, "period", "ratio_to_previous") == [
        ("2025-W01", 3.5 / 20.5)
    ]


def test_sales_with_unknown_rep_are_grouped_in_last_row(spark, tmp_path):
    source_dir = write_shop(
        tmp_path,
        retail_orders=[(3, 40, "2024-11-02 09:00", 10, 99)],
        retail_order_items=[(3, 30, 1, "4.00")],
    )
    reps = questions.rep_performance_by_quarter(spark, source_dir).collect()
    assert [(row.employee_id, row.revenue) for row in reps] == [
        (20, Decimal("20.50")),
        (None, Decimal("7.50")),
    ]


def test_unsold_products_filters_by_branch(spark, tmp_path):
    source_dir = write_shop(tmp_path, retail_products=[(32, 3, "Atlas", "9.00")])
    unsold = questions.unsold_products_by_branch(spark, source_dir, branch_id=11)
    assert collect_sorted_rows(unsold, "branch_id", "product_name") == [
        (11, "Atlas"),
        (11, "Hammer"),
    ]


def test_rep_filter_matches_all_employees_with_same_name(spark, tmp_path):
    source_dir = write_shop(
        tmp_path,
        # Synthetic employee records.
        retail_employees=[
            (21, "Ada", "Stone", "ada2@staff.example", 11),
            (22, "Ab", "Ng", "ab@staff.example", 11),
        ],
        retail_orders=[
            (order_id, 40, "2024-05-02 09:00", 11, order_id) for order_id in (21, 22)
        ],
        retail_order_items=[(order_id, 30, 1, "4.00") for order_id in (21, 22)],
    )
    series = dashboard.rep_quarter_series(spark, source_dir, rep="Ada Stone")
    assert collect_sorted_rows(series, "employee_id", "period", "list_position") == [
        (20, "2024 Q4", 2),
        (21, "2024 Q2", 2),
    ]


def test_pivot_infers_categories(spark, tmp_path):
    source_dir = write_shop(
        tmp_path,
        retail_categories=[(4, "teas")],
        retail_products=[(32, 4, "Black tea", "2.00")],
        retail_orders=[(3, 40, "2024-11-02 09:00", 10, 20)],
        retail_order_items=[(3, 32, 1, "2.00")],
    )
    pivot = dashboard.category_revenue_pivot(spark, source_dir, categories=None)
    assert pivot.columns == ["period", "teas", "tools", "teas_2"]
    assert collect_sorted_rows(pivot) == [
        ("2024-11", None, None, Decimal("2.00")),
        ("2024-12", Decimal("11.50"), Decimal("12.50"), None),
    ]
