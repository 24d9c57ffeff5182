"""Customer segmentation and next-quarter repeat purchase and revenue predictions."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import tally_amount, amount_or_zero
from tillhouse.models.linear import fit_linear, log_scale
from tillhouse.plans.customers import buying_habits
from tillhouse.plans.star import Star, open_star
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently

# Predictions are made as of this date and evaluated against the following quarter.
CUTOFF = date(2024, 10, 1)

RFM_COLUMNS = ("recency_days", "orders", "revenue")
KMEANS_STARTS = 4

# Cap on log spend, above any real total, that keeps extreme extrapolations finite.
_LOG_SPEND_CEILING = 42.0


def customer_segments(spark: SparkSession, folder: str, segments: int = 5) -> DataFrame:
    """Cluster buyers with k-means on standardised log recency, frequency and monetary value.

    Identical points are deduplicated and weighted by their count. The model with the lowest
    training cost across several initialisations is used.
    """
    rfm = buying_habits(open_star(spark, folder))
    features = _standardise_features(rfm, [log_scale(name) for name in RFM_COLUMNS])
    point_counts = rfm.groupBy(F.array(features).alias("point")).agg(
        F.count("*").alias("weight")
    )
    points = materialize(
        point_counts.select(array_to_vector("point").alias("features"), "weight")
    )
    segments = min(segments, points.count())
    if segments < 2:
        return rfm.withColumn("segment", F.lit(0))
    estimators = [
        KMeans(
            k=segments,
            weightCol="weight",
            seed=seed,
            maxIter=50,
            tol=0.005,
            solver="row",
        )
        for seed in range(KMEANS_STARTS)
    ]
    models = run_concurrently(
        spark, [partial(estimator.fit, points) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(
        rfm.withColumn("features", array_to_vector(F.array(features)))
    )
    return clustered.select(*rfm.columns, F.col("prediction").alias("segment"))


def customer_repeat_prediction(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return existing buyers' repurchase probability and outcome for the quarter from `cutoff`."""
    train_df, test_df = _build_train_test_sets(open_star(spark, folder), cutoff)
    probability = fit_linear(
        train_df,
        _history_features(),
        F.col("bought_again"),
        untrained=F.lit(0.5),
        logistic=True,
    )
    return test_df.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def customer_value_prediction(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return existing buyers' predicted and actual spend for the quarter from `cutoff`.

    The model is fitted on a log scale, so it estimates typical spend and is not skewed by the
    walk-in customer.
    """
    train_df, test_df = _build_train_test_sets(open_star(spark, folder), cutoff)
    log_spend = fit_linear(
        train_df,
        _history_features(),
        log_scale("actual_revenue"),
        untrained=log_scale("previous_revenue"),
    )
    spend = F.expm1(
        F.least(F.greatest(log_spend, F.lit(0.0)), F.lit(_LOG_SPEND_CEILING))
    )
    return test_df.select(
        "customer_id",
        "previous_revenue",
        "actual_revenue",
        spend.alias("predicted_revenue"),
    )


def _build_train_test_sets(star: Star, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build train and test customer snapshots, each labelled with the next quarter's outcomes.

    The training snapshot is taken one quarter before `cutoff`, so all its outcomes precede
    `cutoff`. The test snapshot is taken at `cutoff`.
    """
    order_date = F.col("order_date")
    as_of = F.col("seen_on")

    def between_months(start: int, end: int) -> Column:
        return (order_date >= F.add_months(as_of, start)) & (
            order_date < F.add_months(as_of, end)
        )

    def sum_revenue(condition: Column) -> Column:
        return amount_or_zero(F.sum(F.when(condition, F.col("revenue"))))

    is_historical = order_date < as_of
    snapshots = materialize(
        star.orders()
        .withColumn("revenue", tally_amount())
        .withColumn(
            "seen_on",
            F.explode(F.array(F.add_months(F.lit(cutoff), -3), F.lit(cutoff))),
        )
        .groupBy("customer_id", "seen_on")
        .agg(
            F.datediff(as_of, F.max(F.when(is_historical, order_date))).alias(
                "recency_days"
            ),
            F.datediff(as_of, F.min(order_date)).alias("tenure_days"),
            F.count_if(is_historical).alias("orders"),
            F.count_if(between_months(-3, 0)).alias("previous_orders"),
            F.count_if(between_months(-6, -3)).alias("orders_before_that"),
            sum_revenue(is_historical).alias("revenue"),
            sum_revenue(between_months(-3, 0)).alias("previous_revenue"),
            sum_revenue(between_months(0, 3)).alias("actual_revenue"),
            F.bool_or(between_months(0, 3)).alias("bought_again"),
        )
        .filter(F.col("orders") > 0)
    )
    return snapshots.filter(as_of < cutoff), snapshots.filter(as_of == cutoff)


def _history_features() -> list[Column]:
    measures = (
        "recency_days",
        "tenure_days",
        "orders",
        "previous_orders",
        "orders_before_that",
    )
    return [
        *[log_scale(name) for name in measures],
        log_scale("previous_revenue"),
        log_scale(F.col("revenue") / F.col("orders")),
        # Churn signal: orders expected since the last purchase at the customer's usual rate.
        log_scale(F.col("recency_days") * F.col("orders") / F.col("tenure_days")),
    ]


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`; constant features become 0."""
    moments = df.agg(
        *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
