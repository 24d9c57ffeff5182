"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialize


def connected_components(
    edges: DataFrame, merge_fn: Callable[[DataFrame, int], DataFrame] | None = None
) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with a representative `component` node.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This
    shrinks any graph by a constant factor on average, so a chain of n nodes takes about log n
    iterations, and fully contracted components drop out. Adjacency lists are never collected, so
    high-degree nodes need no special handling.

    A custom `merge_fn` may look beyond direct neighbours. It takes the edges and the iteration
    number and returns a `component` for each `node`, which must be a node connected to it.
    """
    merge_fn = merge_fn or _find_min_neighbours
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(merge_fn(edges, len(mappings))))
        contracted = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        edges = materialize(
            contracted.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
    # Compose the mappings in reverse so that the smallest tables are joined first.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("candidate")
        )
        .groupBy("node")
        .agg(F.min_by("candidate", hash_node("candidate")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    return (
        df.join(targets, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .select(df.columns)
    )
