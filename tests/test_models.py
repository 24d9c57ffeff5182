"""Tests that the models outperform baselines on held-out data and do not leak future data."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product as every_combination

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_shop,
    write_source,
)
from tillhouse.models import customers, demand
from tillhouse.models.catalogue import product_category_suggestion
from tillhouse.models.elasticity import category_price_elasticity
from tillhouse.models.forecast import category_units_forecast
from tillhouse.models.recommendations import (
    customer_product_recommendations,
    get_top_unpurchased,
)
from tillhouse.plans.sales import sale_lines
from tillhouse.sources.source import Source, WorkingCopy
from tillhouse.sql_specs import load_sql_spec


def columns(df, *names: str) -> np.ndarray:
    return (
        np.array(collect_sorted_rows(df, *names), dtype=float).reshape(-1, len(names)).T
    )


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_segments_form_five_compact_clusters(spark, request, data):
    result_df = customers.customer_segments(spark, request.getfixturevalue(data))
    *rfm_features, segment = columns(result_df, *customers.RFM_COLUMNS, "segment")
    points = np.log1p(np.maximum(rfm_features, 0)).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array([points[segment == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(points)), segment.astype(int)].sum()
    assert inertia <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (customers.customer_segments, 2),
        (customers.customer_repeat_prediction, 2),
        (customers.customer_value_prediction, 2),
        (category_units_forecast, 3),
    ],
)
def test_models_fit_with_only_two_similar_customers(spark, tmp_path, model, rows):
    spring = "2024-05-01 10:00"
    summer = "2024-08-01 10:00"
    source = write_shop(
        tmp_path,
        retail_orders=[
            (3, 40, spring, 10, 20),
            (4, 41, spring, 10, 20),
            (5, 41, summer, 10, 20),
        ],
        retail_order_items=[(order_id, 30, 1, "4.00") for order_id in (3, 4, 5)],
    )
    assert len(collect_sorted_rows(model(spark, source).dropna())) == rows


def test_repeat_prediction_beats_recency_and_constant_baselines(spark, medium_data):
    result_df = customers.customer_repeat_prediction(spark, medium_data)
    recency, labels, probability = columns(
        result_df, "recency_days", "bought_again", "probability"
    )
    assert area_under_curve(probability, labels) >= area_under_curve(-recency, labels)
    assert ((probability - labels) ** 2).mean() < labels.var()


def test_value_prediction_beats_previous_quarter_baseline(spark, medium_data):
    result_df = customers.customer_value_prediction(spark, medium_data)
    previous, actual, predicted = np.log1p(
        columns(result_df, "previous_revenue", "actual_revenue", "predicted_revenue")
    )
    assert ((predicted - actual) ** 2).mean() < ((previous - actual) ** 2).mean()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    result_df = category_units_forecast(spark, medium_data)
    actual, naive, forecast = columns(
        result_df, "actual_units", "last_year_units", "forecast_units"
    )
    assert abs(forecast - actual).sum() < abs(naive - actual).sum()


@pytest.mark.parametrize("month", ["2024-05", "2024-09"])
def test_forecast_is_robust_to_outlier_order(spark, medium_data, tmp_path, month):
    working_copy = WorkingCopy(spark, medium_data, str(tmp_path / "copy"))
    branch_id = working_copy.branches.first().branch_id
    product_id = working_copy.products.first().product_id
    outlier_source = write_source(
        tmp_path / "wholesale",
        retail_orders=[(-1, 1, f"{month}-15 10:00", branch_id, None)],
        retail_order_items=[(-1, product_id, 1_000_000, "0.40")],
    )
    for table in ("retail_orders", "retail_order_items"):
        working_copy.store.append(table, Source(spark, outlier_source).table(table))
    working_copy.store.publish()
    result_df = category_units_forecast(spark, working_copy.store.root)
    actual, naive, forecast = columns(
        result_df, "actual_units", "last_year_units", "forecast_units"
    )
    assert abs(forecast - actual).sum() < abs(naive - actual).sum()


@pytest.mark.parametrize("seed", [0, 1])
def test_forecast_treats_december_spike_as_seasonality(spark, tmp_path, seed):
    rng, orders, items = random.Random(seed), [], []
    for order_id, (branch_id, month) in enumerate(
        every_combination(range(8), range(24))
    ):
        orders.append(
            (
                order_id,
                1,
                datetime(2023 + month // 12, month % 12 + 1, 15),
                branch_id,
                None,
            )
        )
        for category in range(3):
            mean_units = 3000 if (category, month % 12) == (0, 11) else 300
            items.append(
                (
                    order_id,
                    category,
                    round(mean_units * rng.uniform(0.85, 1.15)),
                    "1.00",
                )
            )
    products = [
        (category, category, f"Product {category}", "1.00") for category in range(3)
    ]
    source = write_source(
        tmp_path,
        retail_products=products,
        retail_orders=orders,
        retail_order_items=items,
    )
    result_df = category_units_forecast(spark, source)
    actual, naive, forecast = columns(
        result_df, "actual_units", "last_year_units", "forecast_units"
    )
    assert abs(forecast - actual).sum() < abs(naive - actual).sum()


@pytest.fixture(scope="module")
def without_future(tmp_path_factory) -> str:
    tables = generate_edge_case_tables(seed=1)
    cutoff = datetime.fromisoformat(customers.CUTOFF.isoformat())
    tables["retail_orders"] = [
        row for row in tables["retail_orders"] if row[2] and row[2] < cutoff
    ]
    return write_source(tmp_path_factory.mktemp("past"), **tables)


@pytest.mark.parametrize(
    ("model", "outcome", "prediction"),
    [
        (customers.customer_repeat_prediction, "bought_again", "probability"),
        (customers.customer_value_prediction, "actual_revenue", "predicted_revenue"),
        (category_units_forecast, "actual_units", "forecast_units"),
        (customer_product_recommendations, "", "score"),
    ],
)
def test_predictions_are_finite_and_do_not_leak_future_data(
    spark, awkward_data, without_future, model, outcome, prediction
):
    with_future = model(spark, awkward_data).drop(outcome).toArrow()
    assert all(
        0 <= value < float("inf") for value in with_future[prediction].to_pylist()
    )
    assert_same_rows(with_future, model(spark, without_future).drop(outcome).toArrow())


def test_elasticity_requires_multiple_price_ratios(spark, tmp_path):
    source = write_source(
        tmp_path,
        retail_products=[(1, 1, "a", "0.30"), (2, 1, "b", "2.10"), (3, 2, "c", "8.00")],
        retail_order_items=[
            (1, 1, 5, "0.10"),
            (1, 2, 1, "0.70"),
            (1, 3, 1, "8.00"),
            (2, 3, 4, "4.00"),
        ],
    )
    assert collect_sorted_rows(category_price_elasticity(spark, source)) == [
        (1, 2, None, None),
        (2, 2, pytest.approx(0), pytest.approx(-2)),
    ]


def test_category_suggestion_meets_accuracy_threshold(spark, medium_data):
    result_df = product_category_suggestion(spark, medium_data)
    _, actual, suggested, confidence = columns(result_df, *result_df.columns)
    assert (actual == suggested).mean() >= 0.75
    assert ((confidence > 0) & (confidence <= 1)).all()


def test_category_suggestion_ignores_own_label(spark, tmp_path):
    other_products = [
        (1, 1, "Green Tea", "1.00"),
        (2, 1, "Black tea", "1.00"),
        (3, 2, "Saw", "1.00"),
    ]

    def get_suggestion(category: int):
        products = [*other_products, (4, category, "WHITE TEA", "1.00")]
        source = write_source(tmp_path / str(category), retail_products=products)
        return collect_sorted_rows(product_category_suggestion(spark, source))[-1][2:]

    assert get_suggestion(1) == get_suggestion(2) == get_suggestion(77)
    assert get_suggestion(2)[0] == 1


def test_category_suggestion_is_null_for_single_product(spark, tmp_path):
    source = write_source(tmp_path, retail_products=[(1, 1, "Tea", "1.00")])
    assert collect_sorted_rows(product_category_suggestion(spark, source)) == [
        (1, 1, None, 0.0)
    ]


def get_purchases_by_customer(
    data_dir: str, before_cutoff: bool
) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    for line in run_sql(data_dir, load_sql_spec("sale_lines")).to_pylist():
        if (line["order_date"] < customers.CUTOFF) == before_cutoff:
            purchases[line["customer_id"]].add(line["product_id"])
    return purchases


def recommend_by_popularity(
    past_purchases: dict[int, set[int]],
) -> dict[int, list[int]]:
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        customer: [product for product in ranking if product not in purchased][:5]
        for customer, purchased in past_purchases.items()
    }


def test_top_unpurchased_matches_brute_force_ranking(spark):
    rankings_df = spark.range(40).selectExpr(
        "id % 2 AS taste",
        "id DIV 2 + 1 AS place",
        "(id DIV 2 * 7 + id % 2) % 20 AS product_id",
    )
    rankings_df = rankings_df.withColumn("score", 1 / F.col("place"))
    customers_df = spark.range(1, 41).selectExpr("id AS customer_id", "id % 2 AS taste")
    scored_df = customers_df.join(rankings_df, "taste")
    is_purchased = F.pmod(F.hash("customer_id", "product_id"), F.lit(40)) < F.col(
        "customer_id"
    )
    customers_df = scored_df.groupBy(customers_df.columns).agg(
        F.count_if(is_purchased).alias("links")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    expected_df = scored_df.filter(~is_purchased).select(
        "customer_id", rank.alias("n"), "product_id", "score"
    )
    purchases_df = scored_df.filter(is_purchased).select("customer_id", "product_id")
    actual_df = get_top_unpurchased(rankings_df, purchases_df, customers_df, top=5)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.filter("n <= 5")
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_recommendations_are_complete_unpurchased_and_sorted_by_score(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    past_purchases = get_purchases_by_customer(data_dir, before_cutoff=True)
    recs_by_customer = defaultdict(list)
    recommendations = collect_sorted_rows(
        customer_product_recommendations(spark, data_dir)
    )
    for customer, rank, product, score in recommendations:
        recs_by_customer[customer].append((score, product))
        assert rank == len(recs_by_customer[customer])
        assert product not in past_purchases[customer]
    for customer, popular_products in recommend_by_popularity(past_purchases).items():
        scores = [score for score, _ in recs_by_customer[customer]]
        assert scores == sorted(scores, reverse=True)
        assert len({product for _, product in recs_by_customer[customer]}) == len(
            popular_products
        )


def test_recommendations_beat_popularity_baseline(spark, medium_data):
    holdout = get_purchases_by_customer(medium_data, before_cutoff=False)
    result_df = customer_product_recommendations(spark, medium_data)
    hits = sum(
        item in holdout[buyer]
        for buyer, item in collect_sorted_rows(result_df, "customer_id", "product_id")
    )
    baseline = recommend_by_popularity(
        get_purchases_by_customer(medium_data, before_cutoff=True)
    )
    assert hits > sum(
        item in holdout[buyer] for buyer in baseline for item in baseline[buyer]
    )


def test_demand_prediction_beats_product_mean_on_holdout_pairs(spark, medium_data):
    source = Source(spark, medium_data)
    pair_cols = ["product_id", "branch_id"]
    sales_df = (
        sale_lines(source).groupBy(pair_cols).agg(F.sum("quantity").alias("units"))
    )
    is_holdout = F.pmod(F.hash(*pair_cols), F.lit(10)) == 0
    train_df = sales_df.filter(~is_holdout)
    eval_df = (
        demand.predict_unsold_units(train_df, source.products, source.branches)
        .join(sales_df.filter(is_holdout), pair_cols)
        .join(
            train_df.groupBy("product_id").agg(F.avg("units").alias("mean")),
            "product_id",
        )
    )
    actual, product_mean, predicted = columns(
        eval_df, "units", "mean", "predicted_units"
    )
    assert abs(predicted - actual).mean() < 0.8 * abs(product_mean - actual).mean()


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_demand_is_predicted_for_every_unsold_pair(spark, request, data):
    data_dir = request.getfixturevalue(data)
    unsold_pairs = run_sql(data_dir, load_sql_spec("never_sold_pairs"))
    result = demand.unsold_pair_demand(spark, data_dir).toArrow()
    assert_same_rows(result, unsold_pairs, ignoring=["predicted_units"])
    assert all(
        0 <= units < float("inf") for units in result["predicted_units"].to_pylist()
    )


def test_never_sold_products_have_lowest_predicted_demand_in_category(
    spark, medium_data
):
    source = Source(spark, medium_data)
    sold_products_df = (
        sale_lines(source).select("product_id", F.lit(True).alias("sold")).distinct()
    )
    predictions_df = demand.unsold_pair_demand(spark, medium_data).join(
        source.products, "product_id"
    )
    by_branch_category = predictions_df.join(
        sold_products_df, "product_id", "left"
    ).groupBy("branch_id", "category_id")
    bounds_df = by_branch_category.agg(
        F.expr("max(predicted_units) FILTER (WHERE sold IS NULL)").alias("best_unsold"),
        F.expr("min(predicted_units) FILTER (WHERE sold)").alias("worst_sold"),
    )
    max_unsold, min_sold = columns(bounds_df.dropna(), "best_unsold", "worst_sold")
    assert len(max_unsold) and (max_unsold < min_sold).all()
