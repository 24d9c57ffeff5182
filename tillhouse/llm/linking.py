"""Connected components of duplicate graphs, computed in few iterations.

Duplicates form many small components. A task holding a bounded batch of edges can therefore merge
whole components at once, whereas merging only direct neighbours takes one iteration per halving.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import ship_library
from tillhouse.operators.components import connected_components

EDGES_PER_BATCH = 1 << 17


def find_components(edges: DataFrame, batch_links: int = EDGES_PER_BATCH) -> DataFrame:
    """Run `connected_components` on `edges` (a, b). Nodes are integers or structs of integers."""
    ship_library(edges.sparkSession)

    def merge_components(current_edges: DataFrame, seed: int) -> DataFrame:
        node_hashes = {
            f"draw_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"
        }
        # Partition by both endpoints so that high-degree nodes do not cause skew.
        batch_id = F.pmod(
            F.xxhash64("a", "b"), F.lit(current_edges.count() // batch_links + 1)
        )
        batched_edges = current_edges.withColumns({**node_hashes, "batch": batch_id})
        schema = batched_edges.selectExpr(
            "a AS node", "a AS lowest", "draw_a AS draw"
        ).schema
        local_roots = batched_edges.groupBy("batch").applyInArrow(
            _find_local_roots, schema
        )
        return local_roots.groupBy("node").agg(
            F.min_by("lowest", "draw").alias("component")
        )

    return connected_components(edges, merge_components)


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch of edges to the reachable node with the smallest hash (`draw`)."""
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    hashes = np.concatenate([edges["draw_a"], edges["draw_b"]])
    fields = endpoints.flatten() if pa.types.is_struct(endpoints.type) else [endpoints]
    # Assign node ids in hash order.
    keys = np.stack([hashes, *fields], axis=1)
    _, first_indices, node_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    (a, b), roots = node_ids.reshape(2, -1), np.arange(len(first_indices))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    nodes = endpoints.take(first_indices)
    hashes = hashes[first_indices]
    yield pa.record_batch(
        {"node": nodes, "lowest": nodes.take(roots), "draw": hashes[roots]}
    )
