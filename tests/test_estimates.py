"""Test that sketch estimates match exact results within their documented error bounds."""

from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, run_sql, write_source
from tillhouse.plans import estimates
from tillhouse.sources.source import Source
from tillhouse.sources.store import Snapshot
from tillhouse.sql_specs import load_sql_spec

RANK_ERROR = 0.005


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_rows(folder: str, spec: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(folder, load_sql_spec(spec)).to_pylist()
    ]


def assert_quantile(values: list[Decimal], percentile: int, estimate: Decimal) -> None:
    quantile = percentile / 100
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + RANK_ERROR) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - RANK_ERROR) * len(values) - 1
    )


def test_distinct_buyers_within_tolerance_at_every_aggregation_level(spark, folder):
    expected = compute_exact_rows(folder, "distinct_buyers")
    actual = collect_sorted_rows(estimates.approx_distinct_customers(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_persisted_sketches_support_ad_hoc_rollup(spark, medium_data, tmp_path):
    estimates.approx_distinct_customers(spark, medium_data, str(tmp_path))
    sketches_df = Snapshot(spark, str(tmp_path)).read("buyer_sketches")
    yearly_total = estimates.combine_buyer_sketches(
        sketches_df.filter("year(month_start) = 2023"), []
    ).first()
    orders_df = Source(spark, medium_data).orders.filter("year(order_timestamp) = 2023")
    exact_count = orders_df.select("customer_id").distinct().count()
    assert yearly_total.approx_customers == pytest.approx(exact_count, rel=0.05)


def test_decile_bounds(spark, folder):
    values = [revenue for *_, revenue in compute_exact_rows(folder, "buying_habits")]
    bounds = collect_sorted_rows(estimates.approx_value_decile_bounds(spark, folder))
    assert [row[:2] for row in bounds] == [
        (p, len(values)) for p in range(10, 100, 10) if values
    ]
    for percentile, _, estimate in bounds:
        assert_quantile(values, percentile, estimate)


def test_weekly_quantiles(spark, folder):
    values_by_week = dict(compute_exact_rows(folder, "weekly_order_values"))
    quantiles = collect_sorted_rows(
        estimates.approx_weekly_order_quantiles(spark, folder)
    )
    assert [row[:3] for row in quantiles] == [
        (week, percentile, len(values))
        for week, values in sorted(values_by_week.items())
        for percentile in (50, 90, 99)
    ]
    for week, percentile, _, estimate in quantiles:
        assert_quantile(values_by_week[week], percentile, estimate)


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_bestsellers(request, session, folder):
    spark = request.getfixturevalue(session)
    counts = compute_exact_rows(folder, "product_line_counts")
    total_lines = sum(count for _, count in counts)
    expected = sorted(
        (product_id, count, total_lines)
        for product_id, count in counts
        if count * 500 >= total_lines
    )
    assert collect_sorted_rows(estimates.approx_bestsellers(spark, folder)) == expected


def test_early_bestseller_is_not_evicted_by_long_tail(spark, tmp_path):
    bestseller_rows = [(order_id, -1, 1, "1.00") for order_id in range(20)]
    long_tail_rows = [(0, product_id, 1, "1.00") for product_id in range(9_980)]
    source_dir = write_source(
        tmp_path, retail_order_items=bestseller_rows + long_tail_rows
    )
    assert collect_sorted_rows(estimates.approx_bestsellers(spark, source_dir)) == [
        (-1, 20, 10_000)
    ]


def test_bestsellers_when_product_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    total_lines = 400_000
    product_expr = "CASE WHEN id < 800 THEN -1 WHEN id % 10 = 0 THEN -2 WHEN id % 1200 = 1 THEN -3 END"
    items_df = spark.range(total_lines).selectExpr(
        "id AS order_id", f"nvl({product_expr}, id) AS product_id"
    )
    items_df.write.parquet(str(tmp_path / "retail_order_items.parquet"))
    exact_counts = dict(
        collect_sorted_rows(
            items_df.filter("product_id IN (-1, -2)").groupBy("product_id").count()
        )
    )
    actual = collect_sorted_rows(estimates.approx_bestsellers(spark, str(tmp_path)))
    assert [product_id for product_id, _, _ in actual] == [-2, -1]
    for product_id, estimate, _ in actual:
        assert 0 <= estimate - exact_counts[product_id] <= total_lines / 500 / 7
