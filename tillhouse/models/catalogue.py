"""Predict each product's category from its name to detect misclassified products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import salted_lookup_join
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize

# Pseudo-count added to each word, distributed across categories by their prior probability.
SMOOTHING = 4.0

# Sentinel token added to every name. It cannot be a real word, so its counts are category sizes.
_ANY_NAME = ""


def product_category_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most likely category for each product name and its naive Bayes probability.

    The model consists only of counts, so each product's contribution is subtracted before scoring.
    This gives exact leave-one-out predictions in one pass, without label leakage.
    """
    products = open_star(spark, folder).known("product")
    words = F.array_union(
        F.split(F.lower("name"), r"[^\p{L}\p{N}]+"), F.lit([_ANY_NAME])
    )
    tokens = products.select(
        "product_id", "category_id", F.explode(words).alias("word")
    )
    log_odds = materialize(
        _compute_log_odds_terms(materialize(_word_counts(tokens)), products.count())
    )
    # Window partitions are small: one row per category.
    max_score = F.max("score").over(Window.partitionBy("product_id"))
    suggestions = (
        salted_lookup_join(tokens, log_odds, ["word", "category_id"], tokens, "inner")
        .repartition("product_id")
        .select("product_id", F.inline("terms"))
        .groupBy("product_id", "candidate")
        .agg(F.sum("term").alias("score"))
        .withColumn("behind", max_score - F.col("score"))
        .groupBy("product_id")
        .agg(
            F.min(F.when(F.col("behind") == 0, F.col("candidate"))).alias(
                "suggested_category_id"
            ),
            (1 / F.sum(F.exp(-F.col("behind")))).alias("confidence"),
        )
    )
    labelled = products.select("product_id", "category_id")
    return labelled.join(suggestions, "product_id", "left").fillna({"confidence": 0.0})


def _word_counts(tokens: DataFrame) -> DataFrame:
    """Return `counts` per word: its frequency in each candidate category and the category size."""
    counts = tokens.groupBy("word", F.col("category_id").alias("candidate")).agg(
        F.count("*").alias("uses")
    )
    category_sizes = counts.filter(F.col("word") == _ANY_NAME).select(
        "candidate", F.col("uses").alias("category_size")
    )
    return (
        counts.join(category_sizes, "candidate")
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("candidate", "uses", "category_size")).alias(
                "counts"
            )
        )
    )


def _compute_log_odds_terms(word_counts: DataFrame, num_products: int) -> DataFrame:
    """Compute log-odds `terms` per word and category_id, leaving out one product of that category.

    Brands and adjectives are randomly distributed across categories and would add noise, so each
    word is weighted by how far its chi-square exceeds the expected value (James-Stein shrinkage).
    """
    held_out = (F.col("candidate") == F.col("category_id")).cast("int")
    frequency, prior, total, weight = map(F.col, ("uses", "prior", "seen", "trust"))
    word_window = Window.partitionBy("word", "category_id")
    num_categories = word_counts.agg(F.max(F.size("counts"))).scalar()
    degrees_of_freedom = num_categories - (F.col("own_size") == 1).cast("int") - 1
    chi_square = (
        F.sum(frequency * (frequency / prior)).over(word_window) / total - total
    )
    lift = F.log1p(weight * frequency / (prior * (SMOOTHING + (1 - weight) * total)))
    # Use decimals so that ties do not depend on summation order.
    term = (
        F.when(F.col("word") == _ANY_NAME, F.log(prior))
        .otherwise(lift)
        .cast("decimal(8,6)")
    )
    return (
        word_counts.select(
            "*", F.inline("counts").alias("category_id", "own_uses", "own_size")
        )
        .select("word", "category_id", "own_size", F.inline("counts"))
        .withColumn("uses", frequency - held_out)
        .filter(frequency > 0)
        .withColumn(
            "prior", (F.col("category_size") - held_out) / max(num_products - 1, 1)
        )
        .withColumn("seen", F.sum(frequency).over(word_window))
        .withColumn("chi_square", F.greatest(chi_square, F.lit(1.0)))
        .withColumn(
            "trust",
            F.greatest(1 - degrees_of_freedom / F.col("chi_square"), F.lit(0.0)),
        )
        .groupBy("word", "category_id")
        .agg(F.collect_list(F.struct("candidate", term.alias("term"))).alias("terms"))
    )
