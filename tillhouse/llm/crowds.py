"""Find similar lines in hot buckets without shuffling or materializing the candidate pairs.

Each bucket is split into blocks, and a task compares a pair of blocks (a *tile*). Every candidate
pair belongs to a tile, and a tile emits fewer edges than it has lines. Small tiles are batched into
*bundles*, because the `PairScreen` prefilter takes about as long for a few pairs as for hundreds.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import stored
from tillhouse.llm.edit_distance import PairScreen, are_similar
from tillhouse.operators.stack import union_all

# A line's weight is its character count plus this fixed per-row overhead.
LINE_WEIGHT = 256
BLOCK_WEIGHT = 1 << 21
PASS_WEIGHT = 1 << 28

_TILE_KEY = ["bucket", "low", "high"]
_CELLS_AT_ONCE, _PAIRS_AT_ONCE = 1 << 18, 1 << 16

LineNormalizer = Callable[[pa.Array], list[str]]
# Takes a batch and two arrays of row indices, and returns a mask of the pairs to compare.
CandidateFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def assign_blocks(entries: DataFrame) -> DataFrame:
    """Assign each (`node`, `group`) to a block in each of its buckets.

    The output column `seats` lists each bucket, block and number of blocks to compare against.

    `entries` must include the bucket's `largest` group, its total `weight` and the weight of its
    other groups, `stray_weight`. Those groups go in the first blocks, so the remaining blocks hold
    only the largest group and need not be compared with each other.
    """
    num_blocks, num_mixed = (
        F.ceil(F.col(name) / BLOCK_WEIGHT) for name in ("weight", "stray_weight")
    )
    block = F.pmod(
        F.xxhash64("node"),
        F.when(F.expr("group = largest"), num_blocks).otherwise(num_mixed),
    )
    num_tiles = F.when(block < num_mixed, num_blocks).otherwise(num_mixed)
    assignment = F.struct("bucket", block.alias("block"), num_tiles.alias("meets"))
    return entries.groupBy("node", "group").agg(
        F.collect_list(assignment).alias("seats")
    )


def find_hot_bucket_edges(
    assigned_lines: DataFrame,
    normalize: LineNormalizer,
    candidate_filter: CandidateFilter,
    min_similarity: float,
) -> DataFrame:
    """Return group edges (a, b) with the same connected components as all similar candidate pairs.

    `assigned_lines` must include each line's `text` and `size`, the output columns of
    `assign_blocks`, and any columns that `candidate_filter` reads.
    """

    def find_bundle_edges(bundle: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in (*_TILE_KEY, "block", "size")]
        (lines,) = bundle.sort_by(sort_keys).combine_chunks().to_batches()
        edges = _find_tile_edges(lines, normalize, candidate_filter, min_similarity)
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    weight = F.col("size") + LINE_WEIGHT
    replication_factor = F.expr("aggregate(seats.meets, 0L, (sum, n) -> sum + n)")
    input_weight, shuffle_weight = assigned_lines.agg(
        F.sum(weight), F.sum(weight * replication_factor)
    ).first()
    num_passes = (shuffle_weight or 0) // max(input_weight or 0, PASS_WEIGHT) + 1
    num_bundles = num_passes * ((shuffle_weight or 0) // num_passes // BLOCK_WEIGHT + 1)
    tiled_lines = (
        assigned_lines.select("*", F.inline("seats"))
        .withColumn("earlier", F.expr("filter(seats.bucket, other -> other < bucket)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("bundle", F.pmod(F.xxhash64(*_TILE_KEY), F.lit(num_bundles)))
        .drop("node", "seats", "meets", "other")
    )
    # Each pass frees its shuffle files, so about one copy of the lines is on disk at a time.
    pass_inputs = (
        tiled_lines.filter(F.col("bundle") % num_passes == i).groupBy("bundle")
        for i in range(num_passes)
    )
    return union_all(
        stored(grouped.applyInArrow(find_bundle_edges, "a long, b long"))
        for grouped in pass_inputs
    )


def _find_tile_edges(
    lines: pa.RecordBatch,
    normalize: LineNormalizer,
    candidate_filter: CandidateFilter,
    min_similarity: float,
) -> Iterator[tuple[int, int]]:
    groups = lines["group"].to_numpy().copy()
    for pairs in _iter_unmerged_pairs(lines, groups, candidate_filter):
        rows, pair_indices = np.unique(pairs, return_inverse=True)
        normalized = normalize(lines["text"].take(rows))
        for a, b in zip(
            *PairScreen(normalized, min_similarity).passing(
                *pair_indices.reshape(2, -1)
            )
        ):
            group_a = groups[rows[a]]
            group_b = groups[rows[b]]
            if group_a != group_b and are_similar(
                normalized[a], normalized[b], min_similarity
            ):
                groups[groups == group_b] = group_a
                yield group_a, group_b


def _iter_unmerged_pairs(
    lines: pa.RecordBatch, groups: np.ndarray, candidate_filter: CandidateFilter
) -> Iterator[np.ndarray]:
    """Yield batches of each tile's candidate row pairs whose `groups` are not yet merged."""
    pending_pairs, num_pending = [], 0
    for start, size in zip(
        *arrays.find_runs(*(lines[name].to_numpy() for name in _TILE_KEY))
    ):
        tile = slice(start, start + size)
        for pairs in _iter_tile_pairs(lines[tile], groups[tile], candidate_filter):
            pending_pairs.append(pairs + start)
            num_pending += pairs.shape[1]
            if num_pending >= _PAIRS_AT_ONCE:
                yield np.hstack(pending_pairs)
                pending_pairs, num_pending = [], 0
    if num_pending:
        yield np.hstack(pending_pairs)


def _iter_tile_pairs(
    lines: pa.RecordBatch, groups: np.ndarray, candidate_filter: CandidateFilter
) -> Iterator[np.ndarray]:
    blocks = lines["block"].to_numpy()
    low_end = np.searchsorted(blocks, lines["low"][0].as_py(), "right")
    high_start = np.searchsorted(blocks, lines["high"][0].as_py())
    bucket_masks = _earlier_bucket_masks(lines["earlier"])
    step = _CELLS_AT_ONCE // len(lines) + 1
    for a_start in range(0, low_end, step):
        a_rows = slice(a_start, min(a_start + step, low_end))
        b_start = max(a_start + 1, high_start)
        groups_differ = groups[a_rows, None] != groups[b_start:]
        a, b = np.nonzero(
            groups_differ & (bucket_masks[a_rows, None] & bucket_masks[b_start:] == 0)
        )
        a, b = a + a_start, b + b_start
        is_candidate = (a < b) & candidate_filter(lines, a, b)
        yield np.stack([a[is_candidate], b[is_candidate]])


def _earlier_bucket_masks(earlier: pa.Array) -> np.ndarray:
    """Return each line's membership bitmask over the 64 most frequent earlier buckets.

    Lines that share an earlier bucket are compared there, so the pair can be skipped here.
    """
    buckets = earlier.flatten().to_numpy()
    _, inverse, counts = np.unique(buckets, return_inverse=True, return_counts=True)
    most_frequent = np.argsort(-counts)[:64]
    bits = np.zeros(len(counts), np.uint64)
    bits[most_frequent] = np.uint64(1) << np.arange(len(most_frequent), dtype=np.uint64)
    masks = np.zeros(len(earlier), np.uint64)
    np.bitwise_or.at(
        masks, arrays.segment_ids(earlier.value_lengths().to_numpy()), bits[inverse]
    )
    return masks
