"""Connect 64-bit fingerprints within a Hamming distance, exactly and without listing all pairs.

A *mask* selects a subset of bits, and fingerprints that agree on those bits share a *signature*.
Masks are chosen so that any two fingerprints within the distance share at least one signature.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import ship_library, stored
from tillhouse.operators.skew import salted_group_join
from tillhouse.operators.stack import union_all

SIGNATURE_COLUMNS = ["mask", "signature"]
# Maximum fingerprints a task collects per signature. Larger buckets are split on additional bits.
BUCKET_LIMIT = 1 << 16
# The equivalent limit for a shard, which holds many buckets.
SHARD_LIMIT = 1 << 18

_FEW, _AT_ONCE = 32, 1 << 17

EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def block_masks(max_distance: int, fixed: int = 0) -> list[int]:
    """Return masks that each extend `fixed` by one of `max_distance` + 1 blocks of the other bits.

    By the pigeonhole principle, fingerprints within the distance agree on at least one block.
    """
    free_bits = [bit for bit in range(64) if not fixed >> bit & 1]
    return [
        fixed | _bits_to_mask(block)
        for block in np.array_split(free_bits, max_distance + 1)
    ]


def wildcard_masks(max_distance: int) -> list[int]:
    """Return deletion-variant masks: half as many, longer segments, with each bit wildcarded in turn.

    If every segment differed in two bits, `max_distance` would be exceeded. An even `max_distance`
    is exceeded even if the last segment differs in only one bit, so that segment needs no wildcard.
    """
    segments = np.array_split(range(64), max_distance // 2 + 1)
    exact_masks = [] if max_distance % 2 else [_bits_to_mask(segments.pop())]
    return [
        _bits_to_mask(bits[bits != wildcard]) for bits in segments for wildcard in bits
    ] + exact_masks


def with_signatures(df: DataFrame, masks: Sequence[int] | Column) -> DataFrame:
    """Explode each row into one per mask, adding the `SIGNATURE_COLUMNS` for its `fingerprint`."""
    masks = masks if isinstance(masks, Column) else F.expr(_array_literal(masks))
    signature = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return df.withColumn("mask", F.explode(masks)).withColumn("signature", signature)


def find_spanning_edges(
    fingerprints: DataFrame,
    masks: Sequence[int],
    max_distance: int,
    limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return enough edges (a, b) within `max_distance` to preserve the connected components.

    `fingerprints` must be unique on `fingerprint`. Rows are joined on signature and verified per
    bucket, and each bucket yields fewer edges than it has members. In a bucket larger than `limit`,
    matches must also agree on a block of the remaining bits, so its members are rebucketed with
    longer masks.
    """
    if not 0 <= max_distance < limit.bit_length():
        raise ValueError(f"max_distance must be from 0 to {limit.bit_length() - 1}")
    ship_library(fingerprints.sparkSession)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_spanning_forest(_find_bucket_edges(batch, max_distance))

    def extend_masks(base_masks: pa.Array) -> pa.Array:
        unique_masks, inverse = np.unique(
            base_masks.to_numpy().view(np.uint64), return_inverse=True
        )
        extended_masks = [
            _to_signed(block_masks(max_distance, mask))
            for mask in unique_masks.tolist()
        ]
        return pa.array(extended_masks, pa.list_(pa.int64())).take(inverse)

    entries = with_signatures(fingerprints.select("fingerprint"), masks)
    edge_dfs = []
    while True:
        bucket_sizes = entries.groupBy(SIGNATURE_COLUMNS).agg(
            F.count("*").alias("members")
        )
        shared_buckets = stored(bucket_sizes.filter(F.col("members") > 1))
        entries = salted_group_join(
            entries, shared_buckets, SIGNATURE_COLUMNS, spread_by=["fingerprint"]
        )
        is_oversized = F.col("members") > limit
        buckets = entries.filter(~is_oversized).groupBy(SIGNATURE_COLUMNS)
        buckets = buckets.agg(F.collect_list("fingerprint").alias("fingerprints"))
        edge_dfs.append(buckets.mapInArrow(find_edges, "a long, b long"))
        if shared_buckets.filter(is_oversized).isEmpty():
            return reduce(lambda acc, df: acc.union(df), edge_dfs).distinct()
        extended_masks = F.arrow_udf(extend_masks, "array<long>")("mask")
        entries = stored(
            entries.filter(is_oversized).select(
                "fingerprint", extended_masks.alias("longer")
            )
        )
        entries = with_signatures(entries, F.col("longer")).drop("longer")


def find_block_edges(
    fingerprints: DataFrame, max_distance: int, limit: int = SHARD_LIMIT
) -> DataFrame:
    """Find edges like `find_spanning_edges` with `block_masks`, adding self-loops for duplicates.

    Blocks are so short that every signature is shared, so instead of being joined as rows,
    fingerprints are packed into blobs and sharded by signature. Shards larger than `limit` are
    resharded with longer masks.
    """
    if not 0 <= max_distance < BUCKET_LIMIT.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {BUCKET_LIMIT.bit_length() - 1}"
        )
    ship_library(fingerprints.sparkSession)
    shuffle_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = (
        max(shuffle_partitions // (max_distance + 1), 4 * fingerprints.count() // limit)
        + 1
    )

    def shard_values(values: np.ndarray, fixed: int) -> Iterator[pa.RecordBatch]:
        values = np.sort(values)
        # Two copies are enough to detect a duplicate fingerprint.
        values = np.delete(values, np.flatnonzero(values[2:] == values[:-2]))
        for mask in np.array(block_masks(max_distance, fixed), np.uint64):
            shard_ids, packed = arrays.pack_by_shard(values, values & mask, num_shards)
            masks = np.full(len(shard_ids), mask).view(np.int64)
            yield pa.record_batch({"mask": masks, "shard": shard_ids, "packed": packed})

    def shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batched(
            (batch["fingerprint"].to_numpy() for batch in batches), 16
        ):
            yield from shard_values(np.concatenate(chunks).view(np.uint64), 0)

    def reshard_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = batch["mask"].to_numpy().view(np.uint64)
            for mask in np.unique(masks).tolist():
                yield from shard_values(
                    _unpack_fingerprints(batch["packed"].filter(masks == mask)), mask
                )

    def find_edges(shard: pa.Table) -> pa.Table:
        values, counts = np.unique(
            _unpack_fingerprints(shard["packed"]), return_counts=True
        )
        edges = _build_spanning_forest(
            _find_edges_for_mask(values, shard["mask"][0].as_py() % 2**64, max_distance)
        )
        duplicates = values[counts > 1].view(np.int64)
        return pa.Table.from_batches(
            [edges, pa.record_batch({"a": duplicates, "b": duplicates})]
        )

    shard_key = ["mask", "shard"]
    schema = "mask long, shard long, packed binary"
    edge_dfs = []
    blobs = fingerprints.select("fingerprint").mapInArrow(shard_rows, schema)
    while True:
        blobs = stored(blobs.withColumn("members", F.length("packed") / 8))
        shard_sizes = blobs.groupBy(shard_key).agg(F.sum("members").alias("members"))
        oversized_shards = stored(shard_sizes.filter(F.col("members") > limit))
        grouped = blobs.join(oversized_shards, shard_key, "left_anti").groupBy(
            shard_key
        )
        edge_dfs.append(grouped.applyInArrow(find_edges, "a long, b long"))
        if oversized_shards.isEmpty():
            return union_all(edge_dfs).distinct()
        blobs = blobs.join(oversized_shards, shard_key, "left_semi").mapInArrow(
            reshard_blobs, schema
        )


def _unpack_fingerprints(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_bytes(blobs)[0].view(np.uint64)


def _find_bucket_edges(buckets: pa.RecordBatch, max_distance: int) -> EdgeBatches:
    masks = buckets["mask"].to_numpy().view(np.uint64)
    for mask in np.unique(masks).tolist():
        members = buckets["fingerprints"].filter(masks == mask)
        for start, end in arrays.iter_batch_ranges(
            members.value_lengths().to_numpy(), _AT_ONCE
        ):
            values = members[start:end].flatten().to_numpy().view(np.uint64)
            yield from _find_edges_for_mask(values, mask, max_distance)


def _find_edges_for_mask(
    values: np.ndarray, mask: int, max_distance: int
) -> EdgeBatches:
    """Yield edges within `max_distance` among the `values` that agree on `mask`."""
    values = values[np.argsort(values & np.uint64(mask))]
    starts, sizes = arrays.find_runs(values & np.uint64(mask))
    is_small = sizes <= _FEW
    yield from _compare_pairwise(
        values, starts[is_small], sizes[is_small], max_distance
    )
    if is_small.all():
        return
    values = values[arrays.concat_ranges(starts[~is_small], sizes[~is_small])]
    sizes = sizes[~is_small]
    starts = arrays.sizes_to_offsets(sizes)[:-1]
    # Longer masks separate unrelated values, but a dense cluster would reappear under each of them.
    distances = np.bitwise_count(values ^ np.roll(values, 1))
    is_dense = (
        np.add.reduceat(distances, starts, dtype=np.int64)
        < 2.5 * (max_distance + 1) * sizes
    )
    for start, size in zip(starts[is_dense], sizes[is_dense]):
        yield from _flood_fill(values[start : start + size], max_distance)
    if not is_dense.all():
        sparse_values = values[np.repeat(~is_dense, sizes)]
        for extended_mask in block_masks(max_distance, mask):
            yield from _find_edges_for_mask(sparse_values, extended_mask, max_distance)


def _compare_pairwise(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_distance: int
) -> EdgeBatches:
    """Compare each bucket's i-th member with its earlier members, vectorized across buckets."""
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    # Sort by descending size so that the buckets with an i-th member form a prefix.
    starts = starts[
        np.argsort(sizes.astype(np.min_scalar_type(_FEW)), kind="stable")[::-1]
    ]
    counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    members = np.empty((len(counts), len(sizes)), np.uint64)
    for i, count in enumerate(counts.tolist()):
        members[i, :count] = values[i:].take(starts[:count])
        is_close = (
            np.bitwise_count(members[:i, :count] ^ members[i, :count]) <= max_distance
        )
        if is_close.any():
            member_idx, bucket_idx = np.divmod(np.flatnonzero(is_close), count)
            yield members[member_idx, bucket_idx], members[i, bucket_idx]


def _flood_fill(unvisited: np.ndarray, max_distance: int) -> EdgeBatches:
    """Yield a cluster's spanning forest edges without comparing visited values with each other."""
    frontier = []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        value = frontier.pop()
        is_close = np.bitwise_count(unvisited ^ value) <= max_distance
        if is_close.any():
            neighbors = unvisited[is_close]
            unvisited = unvisited[~is_close]
            frontier.extend(neighbors)
            yield np.full(len(neighbors), value), neighbors


def _build_spanning_forest(edges: EdgeBatches) -> pa.RecordBatch:
    """Keep only the `edges` that merge two components, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    forest_edges = []
    for left, right in edges:
        for a, b in zip(left.view(np.int64).tolist(), right.view(np.int64).tolist()):
            if (root_a := find_root(a)) != (root_b := find_root(b)):
                parents[root_b] = root_a
                forest_edges.append((min(a, b), max(a, b)))
    endpoints = np.array(forest_edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _bits_to_mask(bits: np.ndarray) -> int:
    return sum(1 << int(bit) for bit in bits)


def _to_signed(masks: Sequence[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _array_literal(masks: Sequence[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in _to_signed(masks))})"
