"""Recommend products that a customer has not bought yet."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models.customers import CUTOFF
from tillhouse.operators.ordered import with_rank
from tillhouse.operators.sizing import scale_tasks_to_input
from tillhouse.operators.skew import salted_lookup_join
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize

# Cluster ids (the `taste` column) start at 1; 0 means unassigned.
NUM_CLUSTERS = 16
REFINEMENT_PASSES = 3

# Smooth each cluster's scores with a prior equivalent to this many average customers.
PRIOR_CUSTOMERS = 100


def customer_product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF, top: int = 5
) -> DataFrame:
    """Recommend the `top` products for each customer, based on sales before `cutoff`.

    Customers are clustered by purchase history, and a product's score is the share of the
    customer's cluster who bought it. The result is the exact top N of all unpurchased products.
    """
    lines = open_star(spark, folder).lines().filter(F.col("order_date") < cutoff)
    line_counts = lines.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("lines")
    )
    with scale_tasks_to_input(lines):
        purchases = materialize(line_counts)
        products = materialize(
            purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        customers = cluster_customers(purchases, products)
        rankings = _rank_products_by_cluster(purchases, customers, products)
        return materialize(get_top_unpurchased(rankings, purchases, customers, top))


def cluster_customers(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's cluster (`taste`) and number of purchased products (`links`).

    Each of the best-selling products seeds a cluster. Customers and products are then alternately
    assigned to the cluster most overrepresented among their purchases and buyers, respectively.
    No pairwise comparison of customers or products is needed.
    """
    seed_products = products.orderBy(F.desc("buyers"), "product_id").limit(NUM_CLUSTERS)
    product_clusters = (
        seed_products.agg(F.sort_array(F.collect_list("product_id")).alias("founders"))
        .select(F.posexplode("founders").alias("position", "product_id"))
        .withColumn("taste", F.col("position") + 1)
    )
    # Product votes are weighted by purchase count. Customer votes have unit weight, so the walk-in
    # customer cannot dominate every product's assignment.
    line_count, unit_weight = F.col("lines"), F.lit(1)
    for _ in range(REFINEMENT_PASSES):
        customers = _assign_clusters(
            purchases, product_clusters, "product_id", "customer_id", line_count
        )
        product_clusters = _assign_clusters(
            purchases, customers, "customer_id", "product_id", unit_weight
        )
    return _assign_clusters(
        purchases, product_clusters, "product_id", "customer_id", line_count
    )


def _assign_clusters(
    purchases: DataFrame,
    clusters: DataFrame,
    source_key: str,
    target_key: str,
    weight: Column,
) -> DataFrame:
    """Assign each `target_key` to the cluster most significantly overrepresented in its votes."""
    vote_sums = [
        F.sum(F.when(F.col("taste") == cluster, weight))
        for cluster in range(1, NUM_CLUSTERS + 1)
    ]
    targets = materialize(
        purchases.join(clusters.select(source_key, "taste"), source_key, "left")
        .groupBy(target_key)
        .agg(F.count("*").alias("links"), F.array(vote_sums).alias("votes"))
        .withColumn(
            "voted", F.expr("aggregate(votes, 0L, (sum, n) -> sum + zeroifnull(n))")
        )
    )
    share_exprs = [
        F.sum(F.col("votes")[index]) / F.sum("voted") for index in range(NUM_CLUSTERS)
    ]
    shares = F.lit(list(targets.agg(*share_exprs).first())).cast("array<double>")
    residuals = F.zip_with(
        "votes",
        shares,
        lambda votes, share: (votes - F.col("voted") * share) / F.sqrt(share),
    )
    cluster = F.zeroifnull(F.array_position("excess", F.array_max("excess"))).cast(
        "int"
    )
    return targets.withColumn("excess", residuals).select(
        target_key, "links", cluster.alias("taste")
    )


def _rank_products_by_cluster(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the `score` and 1-based rank (`place`) of every product in each cluster."""
    sizes = dict(customers.groupBy("taste").count().collect())
    size = F.lit([sizes.get(cluster, 0) for cluster in range(NUM_CLUSTERS + 1)])[
        F.col("taste")
    ]
    prior_buyers = F.col("buyers") * (PRIOR_CUSTOMERS / max(sum(sizes.values()), 1))
    cluster_buyers = (
        purchases.join(customers, "customer_id").groupBy("taste", "product_id").count()
    )
    scored = (
        products.withColumn(
            "taste", F.explode(F.sequence(F.lit(0), F.lit(NUM_CLUSTERS)))
        )
        .join(cluster_buyers, ["taste", "product_id"], "left")
        .withColumn(
            "score", (F.zeroifnull("count") + prior_buyers) / (size + PRIOR_CUSTOMERS)
        )
        .select("taste", "product_id", "score")
    )
    # Every cluster ranks every product, so each occupies an equal-sized range of the global rank.
    rank_in_cluster = F.expr(f"rank - taste * (ranked DIV {NUM_CLUSTERS + 1})")
    ranked = with_rank(scored, ["taste", F.desc("score"), "product_id"])
    return ranked.select(*scored.columns, rank_in_cluster.alias("place"))


def get_top_unpurchased(
    rankings: DataFrame, purchases: DataFrame, customers: DataFrame, top: int
) -> DataFrame:
    """Return the `top` highest-ranked products that each customer has not purchased.

    Each result is at most `top` positions after the start of the ranking or a purchased product,
    and its rank is at most the customer's product count plus `top`. Only those ranks are checked.
    """
    purchased_ranks = (
        purchases.join(customers, "customer_id")
        .join(rankings, ["taste", "product_id"])
        .filter(F.col("place") <= F.col("links") + top)
        .select("customer_id", "taste", "place")
        .unionByName(customers.select("customer_id", "taste", F.lit(0).alias("place")))
    )
    candidates = F.posexplode(F.sequence("place", F.col("place") + top)).alias(
        "behind", "place"
    )
    rank_window = Window.partitionBy("customer_id").orderBy("place")
    top_ranks = materialize(
        purchased_ranks.select("customer_id", "taste", candidates)
        .groupBy("customer_id", "taste", "place")
        .agg(F.min("behind").alias("behind"))
        .filter(F.col("behind") > 0)
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= top)
    )
    # The join key is skewed: nearly all customers map to the top ranks of a few clusters.
    recommended = salted_lookup_join(
        top_ranks, rankings, ["taste", "place"], top_ranks, "inner"
    )
    return recommended.select("customer_id", "list_position", "product_id", "score")
