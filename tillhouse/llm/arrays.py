"""Vectorized NumPy helpers for processing batches of text within a task."""

import gc
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CACHE_LINE_BYTES = 64
_ALL_BITS = np.uint64(2**64 - 1)
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def enable_memory_reuse() -> None:
    """Make the allocator reuse freed array memory, avoiding page faults on later allocations.

    The C allocator retains up to twice as much free memory as the largest block freed so far.
    """
    np.empty(1 << 24, np.uint8)


@cache
def settle_worker() -> None:
    """Freeze live objects so that garbage collection after each task skips imported modules.

    Runs once per process, so objects created by later tasks are collected as usual.
    """
    gc.collect()
    gc.freeze()


def allocate_aligned_rows(
    num_rows: int, size: int, dtype: type = np.uint64
) -> np.ndarray:
    """Allocate `num_rows` uninitialized rows of `size` elements.

    Each row is cache-line aligned, so no SIMD store crosses a cache line boundary.
    """
    row_bytes = (
        -(-size * np.dtype(dtype).itemsize // _CACHE_LINE_BYTES) * _CACHE_LINE_BYTES
    )
    buffer = np.empty(num_rows * row_bytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return (
        buffer[start : start + num_rows * row_bytes]
        .reshape(num_rows, row_bytes)
        .view(dtype)[:, :size]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the `sizes` of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all `columns`."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def split_segments(
    sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into chunks of at most `max_size` elements.

    Returns each chunk's segment index, offset within that segment, and size.
    """
    chunk_counts = -(-sizes // max_size)
    parent_ids = segment_ids(chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * max_size
    return parent_ids, offsets, np.minimum(sizes[parent_ids] - offsets, max_size)


def iter_batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding `target_size` by at most its last item."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return pairwise([*starts.tolist(), len(sizes)])


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> list[pa.Array]:
    """Batch `texts` into one or more slices of about `target_bytes`, never splitting a text."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    return [
        texts[start:end] for start, end in iter_batch_ranges(sizes, target_bytes)
    ] or [texts]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `values`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_by_shard(
    rows: np.ndarray, keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, pa.Array]:
    """Hash-partition `rows` by 64-bit `keys`. Returns each non-empty shard's id and bytes."""
    shard_ids = ((mix(keys) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts, sizes = find_runs(shard_ids.take(order))
    packed = to_binary_array(
        rows.take(order, axis=0).ravel(), sizes_to_offsets(sizes) * rows[:1].size
    )
    return shard_ids[order[starts]].astype(np.int64), packed.cast(pa.binary())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(values: pa.Array, parent_ids: np.ndarray, num_lists: int) -> pa.Array:
    """Group `values` into `num_lists` lists. The input must be sorted by `parent_ids`."""
    offsets = np.searchsorted(parent_ids, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    return mix_in_place(values.copy(), np.empty_like(values))


def mix_in_place(values: np.ndarray, scratch: np.ndarray) -> np.ndarray:
    """Apply `mix` to `values` in place, overwriting a `scratch` buffer of the same shape."""
    values ^= np.right_shift(values, 30, out=scratch)
    values *= _MIX_MULTIPLIERS[0]
    values ^= np.right_shift(values, 27, out=scratch)
    values *= _MIX_MULTIPLIERS[1]
    values ^= np.right_shift(values, 31, out=scratch)
    return values


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive values in O(log(size)) passes."""
    hashes, width = values.astype(np.uint64), 1
    while width < size:
        step = min(width, size - width)
        left = hashes[:-step] * _GOLDEN_RATIO_64
        left ^= left >> 29
        left *= _MIX_MULTIPLIERS[0] + np.uint64(2 * width)
        left += hashes[step:]
        hashes, width = left, width + step
    return mix(hashes)


def hash_ngrams_by_size(
    values: np.ndarray, sizes: list[int], buffers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the `hash_ngrams` result for each size, sharing the common passes.

    `sizes` must be ascending and greater than one. The four rows of `buffers` are reused, so each
    result overwrites the previous one.
    """
    hashes, left, ngram_hashes, scratch = buffers[:, : len(values)]
    hashes[:], width = values, 1
    while width < sizes[-1]:
        np.multiply(hashes, _GOLDEN_RATIO_64, out=left)
        left ^= np.right_shift(left, 29, out=scratch)
        left *= _MIX_MULTIPLIERS[0] + np.uint64(2 * width)
        for size in (size for size in sizes if width < size <= 2 * width):
            step = size - width
            np.add(left[:-step], hashes[step:], out=ngram_hashes[:-step])
            yield mix_in_place(ngram_hashes[: 1 - size], scratch[: 1 - size])
        left[:-width] += hashes[width:]
        hashes, left, width = left, hashes, 2 * width


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span of `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    span_ids, offsets, chunk_sizes = split_segments(sizes, 8)
    chunks = uint64_view[starts[span_ids] + offsets] & (
        _ALL_BITS >> (64 - 8 * chunk_sizes).view(np.uint64)
    )
    chunks += offsets.view(np.uint64) * _GOLDEN_RATIO_64
    return np.add.reduceat(mix(chunks), np.flatnonzero(offsets == 0))


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def compute_simhashes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the SimHash (strict bitwise majority) of each segment of `hashes`, given `sizes`."""
    # Each 64-bit sum packs eight one-byte counters, so cap chunks at 255 hashes to avoid overflow.
    parent_ids, offsets, _ = split_segments(sizes, 255)
    starts = sizes_to_offsets(sizes)[parent_ids] + offsets
    bit_counts = np.empty((len(starts), 8, 8), np.uint8)
    for bit in range(8):
        lanes = hashes >> bit
        lanes &= _LOWEST_BIT_OF_EACH_BYTE
        bit_counts[:, :, bit] = (
            np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        )
    totals = np.add.reduceat(
        bit_counts.reshape(-1, 64), np.flatnonzero(offsets == 0), dtype=np.int32
    )
    majority = totals > sizes[sizes > 0, None] // 2
    result = np.zeros(len(sizes), np.int64)
    result[sizes > 0] = np.packbits(majority, bitorder="little").view(np.int64)
    return result
