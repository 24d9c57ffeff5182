"""Level-wise frequent itemset mining (Agrawal and Srikant's AprioriTid)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import common_lines, frequent_pairs
from tillhouse.operators.stack import union_all
from tillhouse.scratch import materialize


def find_frequent_itemsets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets of two or more `products` with support (`baskets`) of at least `min_baskets`.

    Baskets are never expanded into subsets. Candidates are generated from the previous level's
    frequent itemsets, and each basket is checked only for a candidate's next product. Itemsets list
    their least frequent product first, which avoids join fan-out on a bestseller's many baskets.
    """
    lines, item_counts = common_lines(lines, min_baskets)
    levels = [
        materialize(
            _order_items_by_support(frequent_pairs(lines, min_baskets), item_counts)
        )
    ]
    occurrences = None
    while not (candidates := materialize(_generate_candidates(levels[-1]))).isEmpty():
        if occurrences is None:
            singletons = lines.select(
                "order_id", F.array("product_id").alias("products")
            )
            occurrences = _extend(singletons, _get_prefix_pairs(candidates), lines)
        occurrences = materialize(_extend(occurrences, candidates, lines))
        support_counts = occurrences.groupBy("products").agg(
            F.count("*").alias("baskets")
        )
        levels.append(
            materialize(support_counts.filter(F.col("baskets") >= min_baskets))
        )
    return union_all(levels)


def _order_items_by_support(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    products = F.when(
        F.col("count_a") <= F.col("count_b"), F.array("product_a", "product_b")
    ).otherwise(F.array("product_b", "product_a"))
    return (
        pairs.join(item_counts.toDF("product_a", "count_a"), "product_a")
        .join(item_counts.toDF("product_b", "count_b"), "product_b")
        .select(products.alias("products"), "baskets")
    )


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Pair each frequent itemset with each product_id that extends its suffix to a frequent set."""
    overlap_size = F.size("products") - 1
    suffixes = itemsets.select(
        "products", F.slice("products", 2, overlap_size).alias("overlap")
    )
    prefixes = itemsets.select(
        F.slice("products", 1, overlap_size).alias("overlap"),
        F.element_at("products", -1).alias("product_id"),
    )
    return suffixes.join(prefixes, "overlap").drop("overlap")


def _get_prefix_pairs(triples: DataFrame) -> DataFrame:
    """Return the distinct two-item prefixes of candidate triples, in the candidate schema."""
    return triples.select(
        F.slice("products", 1, 1).alias("products"),
        F.element_at("products", 2).alias("product_id"),
    ).distinct()


def _extend(
    occurrences: DataFrame, candidates: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the orders containing each candidate, given the orders containing its prefix."""
    return (
        occurrences.join(candidates, "products")
        .join(lines, ["order_id", "product_id"])
        .select(
            "order_id",
            F.array_append("products", F.col("product_id")).alias("products"),
        )
    )
