"""Customer value queries: RFM scores, cohort retention, running totals and decile migration."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    TOTAL_TYPE,
    tally_amount,
    amount_or_zero,
    partial_sum_tally,
    sum_tally,
)
from tillhouse.functions.rules import count_or_zero
from tillhouse.operators.ordered import (
    ntile_from_rank,
    with_preceding_aggregates,
    with_rank,
)
from tillhouse.plans.sales import aggregate_by_order, get_orders_with_totals
from tillhouse.plans.star import Star, open_star
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.source import Source

TOP_SCORE = 5


def summarise_customer_orders(source: Source) -> DataFrame:
    """Return every customer's order count, last order time and spend, including undated orders."""
    order_stats = (
        source.orders.join(aggregate_by_order(source.order_items), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.max("order_timestamp").alias("last_order_at"),
            sum_tally().alias("amount"),
        )
    )
    return source.customers.join(order_stats, "customer_id", "left").withColumns(
        {"orders": count_or_zero("orders"), "amount": amount_or_zero("amount")}
    )


def buying_habits(star: Star) -> DataFrame:
    """Return each buyer's `recency_days`, `orders` and `revenue`.

    Recency is measured as of the day after the latest sale to any buyer.
    """
    buyers = materialize(
        star.orders()
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("orders"),
            sum_tally().alias("revenue"),
        )
    )
    latest_date = F.lit(buyers.agg(F.max("last_date")).first()[0]).cast("date")
    recency = F.datediff(latest_date, "last_date") + 1
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer's RFM metrics from 1 to 5 by the fraction of buyers who rank lower."""
    rfm = buying_habits(open_star(spark, folder))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "value_score": F.col("revenue"),
    }
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(rfm, metrics).collect()
    ):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return rfm.withColumns(scores)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly active customers and revenue for each cohort, by month of first purchase."""
    # The input has one row per customer and month, so the number of months bounds this window.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        open_star(spark, folder)
        .takings()
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(partial_sum_tally())
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), sum_tally().alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
    )


def customer_running_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's sequence number, running total and days since the last, per customer."""
    source = Source(spark, source_dir)
    orders = get_orders_with_totals(source.order_items, source.orders)
    order_date = F.col("order_timestamp").cast("date")
    return with_preceding_aggregates(
        orders.select(
            "order_id",
            "customer_id",
            "order_timestamp",
            tally_amount().alias("revenue"),
        ),
        by=["customer_id"],
        order=["order_timestamp", "order_id"],
        sums={"earlier_orders": F.lit(1), "earlier_value": F.col("revenue")},
        latest={"previous_date": order_date},
    ).select(
        "order_id",
        "customer_id",
        (F.col("earlier_orders") + 1).alias("order_number"),
        F.col("revenue").alias("order_total"),
        (F.col("earlier_value") + F.col("revenue"))
        .cast(TOTAL_TYPE)
        .alias("value_to_date"),
        F.datediff(order_date, "previous_date").alias("days_since_previous"),
    )


def customer_decile_migration(
    spark: SparkSession, folder: str, from_year: int = 2023, to_year: int = 2024
) -> DataFrame:
    """Count customers by their revenue deciles in `from_year` and `to_year`.

    A null decile means the customer made no purchases that year.
    """
    years = {"from": from_year, "to": to_year}
    year = F.year("order_date")
    yearly_revenue = materialize(
        open_star(spark, folder)
        .during(
            date(min(from_year, to_year), 1, 1), date(max(from_year, to_year) + 1, 1, 1)
        )
        .takings()
        .filter(year.isin(from_year, to_year))
        .groupBy("customer_id", year.alias("year"))
        .agg(sum_tally().alias("revenue"))
    )

    def compute_deciles(prefix: str) -> DataFrame:
        buyers = yearly_revenue.filter(F.col("year") == years[prefix])
        return with_rank(buyers, [F.desc("revenue"), "customer_id"]).select(
            "customer_id",
            ntile_from_rank(10).alias(f"{prefix}_decile"),
            F.col("revenue").alias(f"{prefix}_revenue"),
        )

    from_df, to_df = run_concurrently(
        spark, [partial(compute_deciles, prefix) for prefix in years]
    )
    return (
        from_df.join(to_df, "customer_id", "full")
        .groupBy("from_decile", "to_decile")
        .agg(
            F.count("*").alias("customers"),
            amount_or_zero(F.sum("from_revenue")).alias("from_revenue"),
            amount_or_zero(F.sum("to_revenue")).alias("to_revenue"),
        )
    )


def _compute_score_thresholds(
    customers: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Return the minimum metric value for each score, at most five rows per metric.

    Applying these thresholds avoids joining the scores back to the customers.
    """
    metric_cols = [
        metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()
    ]
    histogram = (
        customers.select(metric_cols)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    score = 1 + F.expr(f"{TOP_SCORE} * worse DIV {max(customers.count(), 1)}")
    return (
        with_preceding_aggregates(
            histogram, ["measure"], ["merit"], sums={"worse": F.col("count")}
        )
        .groupBy("measure", score.alias("score"))
        .agg(F.min("merit"))
    )
