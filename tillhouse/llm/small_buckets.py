"""Find edges between similar lines in small buckets by co-locating each bucket in one task.

Each bucket is routed by its *home* key, the minimum hash of its members. The many buckets of a
near-duplicate cluster share few home keys, and a line is shuffled once per key. Home keys are
hash-partitioned into *bundles*, and a pair is compared only in the first bundle where it shares
a bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.crowds import LINE_WEIGHT, PASS_WEIGHT, CandidateFilter
from tillhouse.llm.documents import stored
from tillhouse.llm.edit_distance import PairScreen, are_similar
from tillhouse.llm.gram_samples import ENTRIES_PER_SHARD, BucketEntries
from tillhouse.operators.stack import union_all

# A small bucket is a single row with a null `bucket`. An oversized bucket may span many rows.
BUCKETS_SCHEMA = "bucket long, nodes array<long>"
# A bucket is oversized if its line count or total weight exceeds these limits.
MOST_MEMBERS, MOST_WEIGHT = 1024, 1 << 20
BUNDLE_WEIGHT = 1 << 23

_MEETINGS_AT_ONCE = 1 << 19
_PAIRS_AT_ONCE = 1 << 14


def is_small_bucket[T: (Column, np.ndarray)](n_members: T, weight: T) -> T:
    return (n_members <= MOST_MEMBERS) & (weight <= MOST_WEIGHT)


def list_buckets(min_similarity: float, entries: BucketEntries) -> pa.Table:
    """Build `BUCKETS_SCHEMA` rows, splitting small buckets where length alone rules out a match."""
    starts, counts = arrays.find_runs(entries.buckets)
    is_small = is_small_bucket(
        counts, np.add.reduceat(entries.sizes + LINE_WEIGHT, starts)
    )
    is_small = np.repeat(
        is_small & ~np.logical_or.reduceat(entries.scattered, starts), counts
    )
    is_split = is_small & (
        np.roll(entries.sizes, 1) < min_similarity * entries.sizes - 1e-6
    )
    starts, counts = arrays.find_runs(entries.buckets, np.cumsum(is_split))
    nodes = pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(counts).astype(np.int32), entries.names
    )
    columns = {
        "bucket": pa.array(entries.buckets[starts], mask=is_small[starts]),
        "nodes": nodes,
    }
    return pa.table(columns).filter(pa.array((counts > 1) | ~is_small[starts]))


def group_memberships_by_node(buckets: DataFrame) -> DataFrame:
    """Return each `node` with its small buckets' `homes` and its packed memberships (`seats`).

    `buckets` follows `BUCKETS_SCHEMA`. A membership is a home key and a hash of the bucket's
    members, so buckets with identical members are deduplicated.
    """
    n_entries = buckets.agg(F.sum(F.size("nodes"))).first()[0] or 0
    n_partitions = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pack = partial(
        _pack_membership_batches, max(n_partitions, n_entries // ENTRIES_PER_SHARD + 1)
    )
    shards = buckets.mapInArrow(pack, "shard long, seats binary").groupBy("shard")
    return shards.applyInArrow(
        _build_membership_table, "node long, homes array<long>, seats binary"
    )


def _pack_membership_batches(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets in batches:
        counts = buckets["nodes"].value_lengths().to_numpy()
        nodes = buckets["nodes"].flatten().to_numpy().view(np.uint64)
        hashes = arrays.mix(~nodes)
        starts = arrays.sizes_to_offsets(counts)[:-1]
        homes = np.minimum.reduceat(hashes, starts)
        bucket_ids = np.add.reduceat(hashes, starts) | 1
        # Oversized buckets get ID zero, and their memberships are dropped later.
        bucket_ids *= buckets["bucket"].is_null().to_numpy(zero_copy_only=False)
        memberships = np.stack(
            [nodes, homes.repeat(counts), bucket_ids.repeat(counts)], axis=1
        )
        yield pa.record_batch(
            [*arrays.pack_by_shard(memberships, nodes, shards)], ["shard", "seats"]
        )


def _build_membership_table(parcels: pa.Table) -> pa.Table:
    memberships = (
        arrays.flatten_bytes(parcels["seats"])[0].view(np.int64).reshape(-1, 3)
    )
    memberships = memberships.take(np.lexsort(memberships.T[::-1]), axis=0)
    nodes = memberships[arrays.find_runs(memberships[:, 0])[0], 0]
    memberships = memberships[arrays.find_runs(*memberships.T)[0]]
    memberships = memberships[memberships[:, 2] != 0]
    rows = np.searchsorted(nodes, memberships[:, 0])
    home_starts = arrays.find_runs(*memberships.T[:2])[0]
    homes = arrays.to_list_array(
        pa.array(memberships[home_starts, 1]), rows[home_starts], len(nodes)
    )
    offsets = 2 * np.searchsorted(rows, np.arange(len(nodes) + 1))
    packed = arrays.to_binary_array(memberships[:, 1:].flatten(), offsets).cast(
        pa.binary()
    )
    return pa.table({"node": nodes, "homes": homes, "seats": packed})


def find_small_bucket_edges(
    lines_df: DataFrame,
    candidate_filter: CandidateFilter,
    min_similarity: float,
    room: int,
) -> DataFrame:
    """Return edges (a, b) that connect similar lines in small buckets.

    The connected components equal those of all similar pairs that share a small bucket and pass
    `candidate_filter`. `lines_df` has each line's normalised `text`, its `size`, the columns from
    `group_memberships_by_node` and any that `candidate_filter` reads. `room` is the approximate
    total line weight to shuffle per pass.
    """

    def find_edges(bundle: pa.Table) -> pa.Table:
        (lines,) = bundle.combine_chunks().to_batches()
        groups = _cluster_bundle(lines, n_bundles, candidate_filter, min_similarity)
        nodes = lines["node"].to_numpy()
        is_child = groups != np.arange(len(groups))
        return pa.table({"a": nodes[is_child], "b": nodes[groups[is_child]]})

    weight = (
        lines_df.agg(F.sum((F.col("size") + LINE_WEIGHT) * F.size("homes"))).first()[0]
        or 0
    )
    n_partitions = int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_passes = weight // max(room, PASS_WEIGHT) + 1
    n_bundles = max(n_partitions, weight // BUNDLE_WEIGHT + 1)
    bundle_ids = F.array_distinct(
        F.transform("homes", lambda home: F.pmod(home, F.lit(n_bundles)))
    )
    exploded = lines_df.withColumn("bundle", F.explode(bundle_ids)).drop("homes")
    # Each pass frees its shuffle files before the next one starts.
    parts = (
        exploded.filter(F.col("bundle") % n_passes == i).groupBy("bundle")
        for i in range(n_passes)
    )
    return union_all(
        stored(part.applyInArrow(find_edges, "a long, b long")) for part in parts
    )


def _cluster_bundle(
    lines: pa.RecordBatch,
    n_bundles: int,
    candidate_filter: CandidateFilter,
    min_similarity: float,
) -> np.ndarray:
    """Label each row with the lowest row index of its connected component in this bundle."""
    memberships, offsets = arrays.flatten_bytes(lines["seats"])
    homes, buckets = memberships.view(np.int64).reshape(-1, 2).T
    groups = np.arange(len(lines))
    rows = arrays.segment_ids(np.diff(offsets) // 16)
    buckets = np.unique(buckets, return_inverse=True)[1]
    bundle_delta = homes % n_bundles - lines["bundle"][0].as_py()
    earlier = np.sort((rows << 32 | buckets)[bundle_delta < 0])
    is_local = bundle_delta == 0
    for pairs in _iter_candidate_pairs(
        rows[is_local], buckets[is_local], homes[is_local], groups
    ):
        pairs = pairs[:, candidate_filter(lines, *pairs)]
        pairs = pairs[:, ~_shares_earlier_bucket(earlier, *pairs)]
        if pairs.size:
            _merge_similar_pairs(lines["text"], pairs, groups, min_similarity)
    return groups


def _iter_candidate_pairs(
    rows: np.ndarray, buckets: np.ndarray, homes: np.ndarray, groups: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pairs that share a bucket but not a group, most shared buckets first."""
    order = np.lexsort([rows, buckets, homes])
    rows, (starts, counts) = rows[order], arrays.find_runs(buckets[order])
    next_indices = np.arange(1, len(rows) + 1)
    pair_counts = np.repeat(starts + counts, counts) - next_indices
    # Batch all of a row's memberships together to avoid duplicate pairs. Rows stay grouped by home.
    _, first_indices, inverse = np.unique(rows, return_index=True, return_inverse=True)
    by_row = np.argsort(first_indices[inverse])
    offsets = arrays.sizes_to_offsets(arrays.find_runs(rows[by_row])[1])
    pairs_per_row = np.add.reduceat(pair_counts[by_row], offsets[:-1])
    for start, end in arrays.iter_batch_ranges(pairs_per_row, _MEETINGS_AT_ONCE):
        indices = by_row[offsets[start] : offsets[end]]
        a = np.repeat(rows[indices], pair_counts[indices])
        b = rows[arrays.concat_ranges(next_indices[indices], pair_counts[indices])]
        pairs = np.sort((a << 32 | b)[groups[a] != groups[b]])
        starts, shared_counts = arrays.find_runs(pairs)
        pairs = pairs[starts[np.argsort(-shared_counts, kind="stable")]]
        yield np.stack([pairs >> 32, pairs & 0xFFFFFFFF])


def _shares_earlier_bucket(
    earlier: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Flag the pairs that share a bucket in `earlier`, a sorted array of `row << 32 | bucket`."""
    shares_bucket = np.zeros(len(a), bool)
    offsets = np.searchsorted(earlier, np.arange(a.max(initial=0) + 2) << 32)
    for start in range(0, len(a), _PAIRS_AT_ONCE):
        rows = a[start : start + _PAIRS_AT_ONCE]
        counts = offsets[rows + 1] - offsets[rows]
        pair_ids = start + arrays.segment_ids(counts)
        keys = (
            b[pair_ids] << 32
            | earlier[arrays.concat_ranges(offsets[rows], counts)] & 0xFFFFFFFF
        )
        shares_bucket[
            pair_ids[earlier.take(np.searchsorted(earlier, keys), mode="clip") == keys]
        ] = True
    return shares_bucket


def _merge_similar_pairs(
    texts: pa.Array, pairs: np.ndarray, groups: np.ndarray, min_similarity: float
) -> None:
    """Merge the `groups` of similar `pairs` in place, skipping pairs that are already connected.

    Runs three rounds: one pair per line, one per pair of groups, and then all remaining pairs.
    """
    rows, edges = np.unique(pairs, return_inverse=True)
    strings = texts.take(rows).to_pylist()
    edges = edges.reshape(2, -1)
    prefilter = PairScreen(strings, min_similarity)
    for key_fn in (
        (lambda a, b: b),
        (lambda a, b: a << 32 | b),
        (lambda a, b: np.arange(len(a))),
    ):
        edges = edges[:, np.not_equal(*groups[rows[edges]])]
        _, selected = np.unique(key_fn(*groups[rows[edges]]), return_index=True)
        candidates = edges[:, selected]
        edges = np.delete(edges, selected, axis=1)
        similar, undecided = prefilter.verdicts(*candidates)
        _union_groups(groups, *rows[candidates[:, similar]])
        for left, right in candidates[:, undecided].T:
            target, source = sorted(groups[rows[[left, right]]])
            if target != source and are_similar(
                strings[left], strings[right], min_similarity
            ):
                groups[groups == source] = target


def _union_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (groups[a] != groups[b]).any():
        np.minimum.at(
            groups, np.maximum(groups[a], groups[b]), np.minimum(groups[a], groups[b])
        )
        while (groups[groups] != groups).any():
            groups[:] = groups[groups]
