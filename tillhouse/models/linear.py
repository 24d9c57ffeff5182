"""Linear models fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Small ridge penalty that keeps the fit well defined when features are constant or collinear.
RIDGE = 1e-4


def fit_linear(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    untrained: Column,
    logistic: bool = False,
    intercept: bool = True,
    weight: Column | None = None,
) -> Column:
    """Fit a linear or logistic model of `label` on `features` and return its prediction column.

    Return `untrained` if there are no examples, or the constant label if all labels are equal.
    """
    train_df = examples.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
        (F.lit(1.0) if weight is None else weight).alias("weight"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return untrained if min_label is None else F.lit(min_label)
    model = GeneralizedLinearRegression(
        family="binomial" if logistic else "gaussian",
        fitIntercept=intercept,
        weightCol="weight",
        regParam=RIDGE,
    ).fit(train_df)
    terms = [
        float(coef) * feature for coef, feature in zip(model.coefficients, features)
    ]
    score = sum(terms, F.lit(model.intercept))
    return 1 / (1 + F.exp(-score)) if logistic else score


def log_scale(amount: Column | str) -> Column:
    """Return ln(1 + amount), clipping negative amounts to 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))
