"""Sales trends: order totals, gap-filled time series, growth and rollups by location and period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    calendar_parts,
    iso_week_label,
    month_start,
    week_start,
)
from tillhouse.functions.money import (
    TOTAL_TYPE,
    tally_amount,
    amount_or_zero,
    safe_divide,
    partial_sum_tally,
    sum_tally,
)
from tillhouse.functions.rules import count_or_zero
from tillhouse.operators.sizing import scale_tasks_to_input
from tillhouse.plans.sales import aggregate_by_product_group
from tillhouse.plans.star import Star, open_star
from tillhouse.scratch import materialize

# Grouping columns for each rollup level.
PLACE_LEVELS = {
    "branch": ["region_id", "branch_id"],
    "region": ["region_id"],
    "chain": [],
}
TIME_LEVELS = {"quarter": ["year", "quarter"], "year": ["year"], "all": []}
_ROLLUP_COLUMNS = [*PLACE_LEVELS["branch"], *TIME_LEVELS["quarter"]]


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, units and revenue per dated order, with its calendar year and ISO week."""
    orders_df = open_star(spark, folder).orders()
    return orders_df.select(
        "order_id",
        *calendar_parts("order_date", "year", "week"),
        "lines",
        "units",
        tally_amount().alias("total_revenue"),
    )


def weekly_order_value_trend(
    spark: SparkSession, folder: str, weeks: int = 52
) -> DataFrame:
    """Return the weekly average order value and its week-over-week ratio.

    Covers `weeks` weeks, ending with the week of the latest sale. Weeks run from Monday to Sunday,
    and those without orders are included.
    """
    weekly_df = _summarise_recent_weeks(open_star(spark, folder), weeks + 1)
    last_week = F.max("week_start")
    week_starts = F.sequence(
        F.date_sub(last_week, 7 * (weeks - 1)), last_week, F.expr("INTERVAL 7 DAYS")
    )
    previous_week_df = weekly_df.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("avg_order_value").alias("before"),
    )
    return (
        weekly_df.agg(week_starts.alias("mondays"))
        .select(F.explode("mondays").alias("week_start"))
        .join(weekly_df, "week_start", "left")
        .join(previous_week_df, "week_start", "left")
        .select(
            "week_start",
            iso_week_label(F.col("week_start")).alias("period"),
            count_or_zero("orders").alias("orders"),
            "avg_order_value",
            safe_divide(F.col("avg_order_value"), F.col("before")).alias(
                "ratio_to_previous"
            ),
        )
    )


def category_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's monthly revenue, share of the monthly total, and MoM and YoY ratios.

    Months without sales are zero-filled, so a lag of 12 rows is always exactly one year.
    """
    star = open_star(spark, folder)
    totals_df = aggregate_by_product_group(
        star.lines(),
        star.known("product").select("product_id", "category_id"),
        month_start("order_date").alias("month_start"),
    )
    monthly_df = materialize(
        totals_df.select("category_id", "month_start", tally_amount().alias("revenue"))
    )
    categories_df = monthly_df.select("category_id").distinct()
    revenue = F.col("revenue")
    window = Window.partitionBy("category_id").orderBy("month_start")
    return (
        _expand_over_date_range(categories_df, monthly_df, "month_start", "1 MONTH")
        .join(monthly_df, ["category_id", "month_start"], "left")
        .withColumn("revenue", amount_or_zero(revenue))
        .withColumns(
            {
                "month_share": safe_divide(
                    revenue, F.sum(revenue).over(Window.partitionBy("month_start"))
                ),
                "ratio_to_previous_month": safe_divide(
                    revenue, F.lag(revenue, 1).over(window)
                ),
                "ratio_to_previous_year": safe_divide(
                    revenue, F.lag(revenue, 12).over(window)
                ),
            }
        )
    )


def branch_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return zero-filled daily revenue per branch, with rolling 28-day and year-to-date totals."""
    star = open_star(spark, folder)
    full_date = F.col("order_date").alias("full_date")
    daily_df = (
        star.takings().groupBy("branch_id", full_date).agg(sum_tally().alias("revenue"))
    )
    rolling_window = (
        Window.partitionBy("branch_id").orderBy("full_date").rowsBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("branch_id", F.year("full_date")).orderBy(
        "full_date"
    )
    return (
        _expand_over_date_range(
            star.known("branch").select("branch_id"), star.days(), "full_date", "1 DAY"
        )
        .join(daily_df, ["branch_id", "full_date"], "left")
        .withColumn("revenue", amount_or_zero("revenue"))
        .withColumns(
            {
                "revenue_28_days": F.sum("revenue")
                .over(rolling_window)
                .cast(TOTAL_TYPE),
                "revenue_year_to_date": F.sum("revenue")
                .over(ytd_window)
                .cast(TOTAL_TYPE),
            }
        )
    )


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by branch, region and chain, each per quarter, year and all time.

    Orders are pre-aggregated per customer, branch and quarter, which reduces even the walk-in
    customer (a hot key) to a few hundred rows. After repartitioning by customer, the nine grouping
    sets are expanded and exact distinct customer counts computed without shuffling expanded rows.
    """
    star = open_star(spark, folder)
    sum_units = F.sum("units").alias("units")
    sum_orders = F.sum("orders").alias("orders")
    grouping_sets = [
        _rollup_level(place, time) for place in PLACE_LEVELS for time in TIME_LEVELS
    ]
    group_columns = ["place_level", "time_level", *_ROLLUP_COLUMNS]
    rollup_df = (
        star.orders()
        .join(star.known("branch"), "branch_id")
        .groupBy(
            "customer_id",
            "region_id",
            "branch_id",
            *calendar_parts("order_date", "year", "quarter"),
        )
        .agg(partial_sum_tally(), sum_units, F.count("*").alias("orders"))
        .repartition("customer_id")
        .select(
            "customer_id", "tally", "units", "orders", F.inline(F.array(*grouping_sets))
        )
        .groupBy("customer_id", *group_columns)
        .agg(partial_sum_tally(), sum_units, sum_orders)
        .groupBy(group_columns)
        .agg(
            sum_tally().alias("revenue"),
            sum_units,
            sum_orders,
            F.count("*").alias("customers"),
        )
    )
    with scale_tasks_to_input(rollup_df):
        return materialize(rollup_df)


def _rollup_level(place_level: str, time_level: str) -> Column:
    group_columns = PLACE_LEVELS[place_level] + TIME_LEVELS[time_level]
    return F.struct(
        F.lit(place_level).alias("place_level"),
        F.lit(time_level).alias("time_level"),
        *[
            F.when(F.lit(name in group_columns), F.col(name)).alias(name)
            for name in _ROLLUP_COLUMNS
        ],
    )


def _expand_over_date_range(
    df: DataFrame, dates_df: DataFrame, date_col: str, interval: str
) -> DataFrame:
    """Repeat each row of `df` per `interval` from the min to the max `date_col` in `dates_df`."""
    date_range_df = dates_df.agg(
        F.sequence(F.min(date_col), F.max(date_col), F.expr(f"INTERVAL {interval}"))
    )
    return df.withColumn(date_col, date_range_df.scalar()).withColumn(
        date_col, F.explode(date_col)
    )


def _summarise_recent_weeks(star: Star, weeks: int) -> DataFrame:
    """Return weekly order count and average value for the `weeks` weeks up to the latest sale."""

    def aggregate_weeks_through(last_week_start: date) -> DataFrame:
        end = last_week_start + timedelta(weeks=1)
        return materialize(
            star.during(end - timedelta(weeks=weeks), end)
            .orders()
            .groupBy(week_start("order_date").alias("week_start"))
            .agg(
                F.count("*").alias("orders"),
                safe_divide(sum_tally(), F.count("*")).alias("avg_order_value"),
            )
        )

    def get_latest_week(df: DataFrame, date_col: str) -> date | None:
        return df.agg(week_start(F.max(date_col))).first()[0]

    # Try the latest order first: it nearly always has items, and is much cheaper to find than the
    # latest sale.
    last_order_week = get_latest_week(star.days(), "full_date") or date(1970, 1, 5)
    weekly_df = aggregate_weeks_through(last_order_week)
    last_sale_week = get_latest_week(weekly_df, "week_start") or get_latest_week(
        star.takings(), "order_date"
    )
    return (
        weekly_df
        if last_sale_week in (last_order_week, None)
        else aggregate_weeks_through(last_sale_week)
    )
