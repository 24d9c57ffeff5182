"""Bucket lines with similar text using MinHash LSH, regardless of their SimHash distance.

Changing one word flips a fifth of a short line's SimHash bits but preserves most of its character
n-grams. Each line therefore keeps its minimum n-gram hash under several seeds (MinHash), and lines
share a bucket if they agree on two consecutive MinHash values.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import ship_library, stored
from tillhouse.llm.line_grams import (
    SLOT_PADDING,
    LONG_GRAM,
    LineSlots,
    hash_slot_ngrams,
    pack_into_slots,
)
from tillhouse.operators.stack import union_all

NUM_MINHASHES = 24
# Maximum line length for each n-gram size. Long n-grams separate unrelated lines, but in a short
# line a single edit would change most of them.
MAX_LINE_LENGTH_BY_NGRAM = {LONG_GRAM: np.inf, 8: 56, 5: 28, 3: 14}
# Approximate number of entries that a task sorts at a time.
ENTRIES_PER_SHARD = 1 << 19

# Must divide `NUM_MINHASHES`.
_NUM_PASSES = 2
# An entry is a (key, line id) pair. From high bits to low, the key packs the bucket (a MinHash
# index, its value and the next value), a flag for buckets split across shards, and the line length.
_SCATTERED, _BUCKET_SHIFT = 1 << 23, 24
# A bucket is split across shards if it has more than this many entries in one batch.
_TOGETHER = 16
_NGRAMS_PER_BATCH = 1 << 16
_SEEDS = (
    arrays.mix(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Odd seeds are invertible mod 2**32, so one multiplication turns a seed's hash into the next seed's.
_STEPS = _SEEDS * np.array(
    [pow(seed, -1, 2**32) for seed in [1, *_SEEDS[:-1].tolist()]], np.uint32
)


class BucketEntries(NamedTuple):
    """A shard's entries in shared buckets, sorted by bucket, line length and line id (`names`)."""

    buckets: np.ndarray
    names: np.ndarray
    sizes: np.ndarray  # Line lengths, capped at about 8 million.
    scattered: (
        np.ndarray
    )  # Set on at least one entry of each bucket that spans multiple shards.


def compute_minhashes(slots: LineSlots, long_ngram_hashes: np.ndarray) -> pa.Array:
    """Return each line's `NUM_MINHASHES` 16-bit hashes per applicable n-gram size, as bytes."""
    applicable = slots.sizes[:, None] <= np.array(
        list(MAX_LINE_LENGTH_BY_NGRAM.values())
    )
    offsets = arrays.sizes_to_offsets(applicable.sum(axis=1))
    signatures = np.empty((offsets[-1], NUM_MINHASHES), "<u2")
    for i, ngram_size in enumerate(MAX_LINE_LENGTH_BY_NGRAM):
        line_indices = np.flatnonzero(applicable[:, i])
        line_slots = slots
        ngram_hashes = long_ngram_hashes
        if not len(line_indices):
            break
        if ngram_size != LONG_GRAM:
            starts = slots.offsets[line_indices] + SLOT_PADDING
            sizes = slots.sizes[line_indices]
            line_slots = pack_into_slots(
                slots.symbols[arrays.concat_ranges(starts, sizes)], sizes
            )
            (ngram_hashes,) = hash_slot_ngrams(line_slots, {ngram_size: np.uint32})
        signatures[offsets[line_indices] + i] = _min_hash_per_slot(
            line_slots, ngram_hashes[SLOT_PADDING:]
        ).T
    return arrays.to_binary_array(signatures.ravel(), offsets * NUM_MINHASHES).cast(
        pa.binary()
    )


def _min_hash_per_slot(slots: LineSlots, ngram_hashes: np.ndarray) -> np.ndarray:
    """Return the minimum n-gram hash for each seed and line slot."""
    # Lines wrap around, so their ends appear in as many n-grams as their middle. The rest of each
    # slot is padded with the line's first n-gram.
    starts = slots.offsets[:-1]
    widths = np.diff(slots.offsets)
    ngram_hashes[slots.beyond(slots.sizes)] = np.repeat(
        ngram_hashes[starts], widths - slots.sizes
    )
    minhashes = np.empty((NUM_MINHASHES, len(starts)), np.uint32)
    for first, end in arrays.iter_batch_ranges(widths, _NGRAMS_PER_BATCH):
        block = ngram_hashes[starts[first] : slots.offsets[end]]
        bounds = starts[first:end] - starts[first]
        (permuted,) = arrays.allocate_aligned_rows(1, len(block), np.uint32)
        permuted[:] = block
        for multiplier, row in zip(_STEPS, minhashes[:, first:end]):
            permuted *= multiplier
            np.minimum.reduceat(permuted, bounds, out=row)
    return minhashes


def _entries_to_table(entries: BucketEntries) -> pa.Table:
    return pa.table({"bucket": entries.buckets, "name": entries.names})


def find_shared_buckets(
    lines: DataFrame,
    id_col: str,
    to_table: Callable[[BucketEntries], pa.Table] = _entries_to_table,
    schema: str = "bucket long, name long",
) -> DataFrame:
    """Return each line's `id_col` (a long) with every `bucket` it shares with another line.

    The `samples` column holds MinHashes as shorts or packed bytes. A custom `to_table` can emit rows
    with its own `schema` instead, and receives line lengths if `lines` has a `size` column.

    Each line has dozens of entries, nearly all in singleton buckets, so they are not shuffled as
    rows. Each batch sends one packed blob to each shard, where a sort finds the bucket collisions.
    """

    def find_collisions(blobs: pa.Table) -> pa.Table:
        return to_table(_find_shared_entries(blobs))

    def run_pass(first: int) -> DataFrame:
        blobs = lines.mapInArrow(
            partial(_pack_entries_by_shard, first, num_shards),
            "shard long, entries binary",
        )
        return (
            blobs.groupBy("shard")
            .applyInArrow(find_collisions, schema)
            .withColumnRenamed("name", id_col)
        )

    ship_library(lines.sparkSession)
    lines = lines.select(
        F.col(id_col).alias("name"), "samples", *{"size"} & {*lines.columns}
    )
    is_packed = dict(lines.dtypes)["samples"] == "binary"
    num_entries = lines.agg(
        F.sum(F.length("samples") / 2 if is_packed else F.size("samples"))
    ).first()[0]
    shuffle_partitions = int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(
        shuffle_partitions,
        int(num_entries or 0) // _NUM_PASSES // ENTRIES_PER_SHARD + 1,
    )
    # Each pass deletes its shuffle files, so only a fraction of the entries is on disk at a time.
    return union_all(stored(run_pass(first)) for first in range(_NUM_PASSES))


def _pack_entries_by_shard(
    first: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries for every `_NUM_PASSES`th MinHash starting at `first`, packed by shard."""
    hash_indices = np.arange(first, NUM_MINHASHES, _NUM_PASSES)
    for batch in batches:
        signatures, counts = _to_signature_matrix(batch["samples"])
        keys = (
            arrays.concat_ranges(0, counts)[:, None] * NUM_MINHASHES + hash_indices
        ) << 16 | signatures[:, hash_indices]
        keys = (keys << 16 | signatures[:, (hash_indices + 1) % NUM_MINHASHES]).ravel()
        line_ids = batch["name"].to_numpy().repeat(counts * len(hash_indices))
        entries = np.stack([keys << _BUCKET_SHIFT, line_ids], axis=1)
        if "size" in batch.column_names:
            sizes = np.minimum(batch["size"].to_numpy(), _SCATTERED - 1)
            entries[:, 0] |= sizes.repeat(counts * len(hash_indices))
        # Salt hot keys to avoid skew. One unsalted entry per key is enough to represent this batch.
        hot_indices = _find_frequent_key_positions(keys, _TOGETHER)
        entries[hot_indices, 0] |= _SCATTERED
        salted_indices = hot_indices[np.diff(keys[hot_indices], prepend=-1) == 0]
        keys[salted_indices] += line_ids[salted_indices]
        shard_ids, packed = arrays.pack_by_shard(entries, keys.view(np.uint64), shards)
        yield pa.record_batch({"shard": shard_ids, "entries": packed})


def _to_signature_matrix(minhashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `minhashes` as a matrix with `NUM_MINHASHES` columns, and the row count per line."""
    if pa.types.is_list(minhashes.type):
        values = minhashes.flatten().to_numpy()
        counts = minhashes.value_lengths().to_numpy()
    else:
        values, offsets = arrays.flatten_bytes(minhashes)
        counts = np.diff(offsets) // 2
    return values.view("<u2").reshape(-1, NUM_MINHASHES), counts // NUM_MINHASHES


def _find_shared_entries(blobs: pa.Table) -> BucketEntries:
    keys, line_ids = (
        arrays.flatten_bytes(blobs["entries"])[0].view(np.int64).reshape(-1, 2).T
    )
    is_shared = keys & _SCATTERED != 0
    is_shared[_find_frequent_key_positions(keys >> _BUCKET_SHIFT, 1)] = True
    keys = keys[is_shared]
    line_ids = line_ids[is_shared]
    order = np.lexsort([line_ids, keys & ~_SCATTERED])
    keys, line_ids = keys[order], line_ids[order]
    return BucketEntries(
        keys >> _BUCKET_SHIFT, line_ids, keys & _SCATTERED - 1, keys & _SCATTERED != 0
    )


def _find_frequent_key_positions(keys: np.ndarray, threshold: int) -> np.ndarray:
    """Return the positions of `keys` that occur more than `threshold` times, sorted by key."""
    sorted_keys = np.sort(keys)
    low_bits = (1 << len(keys).bit_length()) - 1
    # `sort` is much faster than `argsort`, so prefilter with it and argsort only the few candidates.
    prefilter = np.zeros(low_bits + 1, bool)
    prefilter[
        sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
        & low_bits
    ] = True
    candidates = np.flatnonzero(prefilter.take(keys & low_bits))
    candidates = candidates[np.argsort(keys[candidates])]
    _, counts = arrays.find_runs(keys[candidates])
    return candidates[np.repeat(counts > threshold, counts)]
