"""Forecast next quarter's unit sales per branch and category.

Monthly values are not clipped. Seasonality affects all branches while a one-off order affects only
one, so levels are estimated across branches. All estimates downweight outliers with Huber weights.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import safe_divide
from tillhouse.functions.rules import count_or_zero
from tillhouse.models.customers import CUTOFF
from tillhouse.models.linear import fit_linear
from tillhouse.operators.sizing import scale_tasks_to_input
from tillhouse.plans.sales import aggregate_by_product_group
from tillhouse.plans.star import Star, open_star
from tillhouse.scratch import materialize

FORECAST_MONTHS = 3
HUBER_PASSES = 3

# Variance floor: low-volume series are assumed to vary as if they sold this many units a month.
NOISE_FLOOR_UNITS = 10.0

_SERIES_KEY = ["branch_id", "category_id"]


def category_units_forecast(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast units per branch and category for three months from the start of `cutoff`'s month.

    Individual series are noisy, so the forecast blends each series' history with chain-wide
    category seasonality and the branch's recent sales share. Blend weights are fitted on backtests
    of the previous two quarters. Actual and prior-year units are returned for comparison.
    """
    star = open_star(spark, folder)
    first_month = cutoff.replace(day=1)
    with scale_tasks_to_input(star.lines()):
        examples = materialize(
            _build_forecast_examples(_build_monthly_history(star, first_month))
        )
    forecast = baseline = F.col("by_branch_share")
    # The variance of a count grows with its mean.
    variance = baseline + NOISE_FLOOR_UNITS
    for _ in range(HUBER_PASSES):
        forecast = fit_linear(
            examples.filter((F.col("origin") < first_month) & (baseline > 0)),
            [baseline, F.col("by_series_share"), F.col("last_year_units")],
            F.col("actual_units"),
            untrained=baseline,
            intercept=False,
            weight=_huber_weight(F.col("actual_units") - forecast, F.sqrt(variance))
            / variance,
        )
    return examples.filter(F.col("origin") == first_month).select(
        *_SERIES_KEY,
        F.month("month").alias("month"),
        "actual_units",
        "last_year_units",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def _build_monthly_history(star: Star, first_month: date) -> DataFrame:
    """Build 15 monthly lags (`back`) per series and forecast `origin`, with units `sold`, the
    branch's sales `share`, the chain-wide category `level` and the series' `affinity`.
    """
    categories = star.known("product").select("product_id", "category_id")
    month = month_start("order_date").alias("month")
    origins = [
        F.add_months(F.lit(first_month), -FORECAST_MONTHS * offset)
        for offset in range(3)
    ]
    history = (
        aggregate_by_product_group(star.lines(), categories, "branch_id", month)
        .groupBy(_SERIES_KEY)
        # One entry per calendar month.
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias(
                "units"
            )
        )
        .withColumn("origin", F.explode(F.array(origins)))
        .filter(F.array_min(F.map_keys("units")) < F.col("origin"))
        .withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(15))))
        .withColumn(
            "sold",
            F.greatest(
                _units_in_month(F.add_months("origin", -F.col("back"))), F.lit(0)
            ),
        )
    )
    branch_window = _within("back", "branch_id")
    chain_window = _within("back")
    monthly_share = safe_divide(
        F.sum("sold").over(branch_window), F.sum("sold").over(chain_window)
    )
    quarterly_share = F.median("share").over(
        _within(F.ceil(F.col("back") / 3), "branch_id")
    )
    total_share = F.sum(F.col("share") / F.col("categories")).over(chain_window)
    history = (
        history.withColumns(
            {"share": monthly_share, "categories": F.count("*").over(branch_window)}
        )
        .withColumn("share", quarterly_share)
        .withColumn("share", F.zeroifnull(safe_divide(F.col("share"), total_share)))
    )
    history = _with_robust_rate(
        history, "level", F.col("share"), ["back", "category_id"]
    )
    return _with_robust_rate(
        history, "affinity", F.col("share") * F.col("level"), _SERIES_KEY
    )


def _with_robust_rate(
    history: DataFrame, name: str, exposure: Column, keys: Sequence[str]
) -> DataFrame:
    """Add units `sold` per `exposure`, grouped by `keys` and Huber-weighted around the median."""
    window, sold = _within(*keys), F.col("sold")
    median = F.percentile(
        safe_divide(sold, exposure), 0.5, F.ceil(1000 * F.sqrt(exposure))
    ).over(window)
    expected = F.zeroifnull(name) * exposure
    weight = F.when(
        exposure > 0, _huber_weight(sold - expected, expected + NOISE_FLOOR_UNITS)
    )
    rate = safe_divide(
        F.sum(weight * sold).over(window), F.sum(weight * exposure).over(window)
    )
    return history.withColumn(name, median).withColumn(name, F.zeroifnull(rate))


def _build_forecast_examples(history: DataFrame) -> DataFrame:
    """Return actual units and pre-origin estimates per series, `origin` and forecast `month`."""
    lag = F.col("back")
    series_window = _within(*_SERIES_KEY)

    def sum_chain_units(min_lag: int, max_lag: int) -> Column:
        expected = F.when(
            lag.between(min_lag, max_lag), F.col("share") * F.col("level")
        )
        return F.sum(expected).over(_within())

    def trailing_average(name: str) -> Column:
        return F.avg(F.when(lag <= 3, F.col(name))).over(series_window)

    # Scale the category's prior-year level by chain-wide growth, or fall back to its recent level.
    projected_level = F.col("level") * safe_divide(
        sum_chain_units(1, 3), sum_chain_units(13, 15)
    )
    baseline = F.coalesce(
        projected_level, trailing_average("level")
    ) * trailing_average("share")
    return (
        history.withColumns(
            {"by_branch_share": baseline, "month": F.add_months("origin", 12 - lag)}
        )
        .filter(lag.between(13 - FORECAST_MONTHS, 12))
        .select(
            *_SERIES_KEY,
            "origin",
            "month",
            _units_in_month(F.col("month")).alias("actual_units"),
            _units_in_month(F.add_months("month", -12)).alias("last_year_units"),
            "by_branch_share",
            (F.col("by_branch_share") * F.col("affinity")).alias("by_series_share"),
        )
    )


def _units_in_month(month: Column) -> Column:
    return count_or_zero(F.try_element_at("units", month))


def _within(*keys: Column | str):
    """Return a window partitioned by `origin` and `keys`.

    Partitions hold at most 15 rows per branch and category, regardless of sales volume.
    """
    return Window.partitionBy("origin", *keys)


def _huber_weight(residual: Column, threshold: Column) -> Column:
    return threshold / F.greatest(F.abs(residual), threshold)
