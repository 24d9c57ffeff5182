"""Vectorized line normalization, character n-gram hashing and SimHash computation.

Each line is packed into a *slot*, laid out so that a single hashing pass yields both the short
n-grams of the zero-padded line and the long circular n-grams that wrap around its end. Steps that
make multiple passes over the n-grams work in blocks that fit in the CPU cache.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.words import SPACE, character_folding, to_code_points

GRAM, LONG_GRAM = 5, 12
SLOT_PADDING = GRAM - 1

_NGRAM_BITS = 36
# Slots are padded to a multiple of this group size, the largest vote count that fits in four bits.
_STACK = 15
_AT_ONCE = 24_000
_STACKS_AT_ONCE = 2048
_SORTED_AT_ONCE = 1000
# Setting this bit lets keys be viewed as normal floats with the same ordering, which sort faster.
_AS_FLOAT = 1 << 62


class LineSlots(NamedTuple):
    """Each slot holds `SLOT_PADDING` zeros, a line, copies of its prefix and suffix, then zeros."""

    symbols: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray  # Line lengths, excluding the padding and copies.

    def beyond(self, used_sizes: np.ndarray) -> np.ndarray:
        """Return the positions after the first `used_sizes` elements of each slot."""
        return arrays.concat_ranges(
            self.offsets[:-1] + used_sizes, np.diff(self.offsets) - used_sizes
        )


def normalize_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized lines' code points, their offsets, and the line count of each text.

    Every word is followed by one space.
    """
    empty, newline = pa.array(["", "\n"], texts.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(texts, empty, newline)
    )
    line_starts = np.concatenate([[0], np.flatnonzero(code_points == ord("\n")) + 1])
    fold_table = character_folding("LMN")
    folded = np.empty_like(code_points)
    for start in range(0, len(code_points), _AT_ONCE):
        fold_table.take(
            code_points[start : start + _AT_ONCE],
            mode="clip",
            out=folded[start : start + _AT_ONCE],
        )
    extra_spaces = folded == SPACE
    extra_spaces[1:] &= extra_spaces[:-1]
    line_counts = np.diff(np.searchsorted(line_starts, offsets))
    return (
        folded[~extra_spaces],
        line_starts - np.searchsorted(np.flatnonzero(extra_spaces), line_starts),
        line_counts,
    )


def pack_into_slots(symbols: np.ndarray, sizes: np.ndarray) -> LineSlots:
    """Pack concatenated, non-empty lines into padded slots."""
    head = np.arange(LONG_GRAM - 1)
    tail = np.arange(SLOT_PADDING)
    offsets = arrays.sizes_to_offsets(
        -(-(sizes + 2 * SLOT_PADDING + len(head)) // _STACK) * _STACK
    )
    packed = np.zeros(offsets[-1] + SLOT_PADDING + len(head), np.uint32)
    starts = offsets[:-1, None] + SLOT_PADDING
    ends = starts + sizes[:, None]
    span_lengths = np.diff(
        np.hstack([starts, ends]).ravel(), prepend=0, append=len(packed)
    )
    packed[np.repeat(np.arange(len(span_lengths)) % 2 == 1, span_lengths)] = symbols
    packed[ends + head] = packed[starts + head % sizes[:, None]]
    packed[ends + len(head) + tail] = packed[ends - SLOT_PADDING + tail]
    return LineSlots(packed, offsets, sizes)


def hash_slot_ngrams(
    slots: LineSlots, dtype_by_size: dict[int, type]
) -> list[np.ndarray]:
    """For each n-gram size, return the hash at every position, truncated to that size's dtype."""
    count = len(slots.symbols) - LONG_GRAM + 1
    outputs = [np.empty(count, dtype) for dtype in dtype_by_size.values()]
    buffers = arrays.allocate_aligned_rows(4, _AT_ONCE + LONG_GRAM)
    for start in range(0, count, _AT_ONCE):
        end = min(start + _AT_ONCE, count)
        block = slots.symbols[start : end + LONG_GRAM - 1]
        for output, hashes in zip(
            outputs, arrays.hash_ngrams_by_size(block, list(dtype_by_size), buffers)
        ):
            output[start:end] = hashes[: end - start]
    return outputs


def compute_slot_simhashes(
    slots: LineSlots, ngrams: np.ndarray, seeds: int
) -> list[np.ndarray]:
    """Compute SimHashes of the short `ngrams`, treating each repeat as a separate feature.

    Weighting n-grams by frequency instead would make all long lines in a language look alike.
    """
    groups = _extract_features(slots, ngrams).reshape(-1, _STACK)
    votes = np.empty((seeds, 2, 2, len(groups)), np.uint64)
    buffers = arrays.allocate_aligned_rows(3, _STACK * _STACKS_AT_ONCE)
    for start in range(0, len(groups), _STACKS_AT_ONCE):
        block = slice(start, start + _STACKS_AT_ONCE)
        hashes, scratch, sums = (
            row.reshape(3, 5, -1) for row in buffers[:, : groups[block].size]
        )
        hashes.reshape(_STACK, -1)[:] = groups[block].T
        for seed in range(seeds):
            # Zero padding stays zero after mixing, so it contributes no votes.
            _sum_lanes(arrays.mix_in_place(hashes, scratch), 1, scratch, *sums[:2])
            for parity in range(2):
                _sum_lanes(sums[parity], 2, scratch[0], *votes[seed, :, parity, block])
    line_ids, offsets, _ = arrays.split_segments(np.diff(slots.offsets), 255)
    chunk_starts = (slots.offsets[line_ids] + offsets) // _STACK
    first_chunks = np.flatnonzero(offsets == 0)
    return [
        _majority_vote(
            seed_votes, chunk_starts, first_chunks, slots.sizes + SLOT_PADDING
        )
        for seed_votes in votes
    ]


def _extract_features(slots: LineSlots, ngrams: np.ndarray) -> np.ndarray:
    """Fill each slot with its line's n-grams, tagged by occurrence number, followed by zeros."""
    ngrams = ngrams[: slots.offsets[-1]]
    slot_sizes = np.diff(slots.offsets)
    tail_positions = (slots.offsets[:-1] + slots.sizes)[:, None] + np.arange(
        SLOT_PADDING
    )
    ngrams[tail_positions] = ngrams[tail_positions + SLOT_PADDING + LONG_GRAM - 1]
    unused = slots.beyond(slots.sizes + SLOT_PADDING)
    # Used and unused segments get consecutive key prefixes, so sorting only reorders within each.
    segment_sizes = np.stack(
        [slots.sizes + SLOT_PADDING, slot_sizes - slots.sizes - SLOT_PADDING], axis=1
    ).ravel()
    key_prefixes = (
        np.arange(2 * (_AT_ONCE // _STACK + 1), dtype=np.uint64) << _NGRAM_BITS
        | _AS_FLOAT
    )
    is_repeat = np.zeros(len(ngrams), bool)
    sort_keys = ngrams.view(np.float64)
    sort_bounds = slots.offsets[arrays.find_runs(slots.offsets // _SORTED_AT_ONCE)[0]]
    for first_slot, end_slot in arrays.iter_batch_ranges(slot_sizes, _AT_ONCE):
        start = slots.offsets[first_slot]
        stop = slots.offsets[end_slot]
        block = ngrams[start:stop]
        block_segment_sizes = segment_sizes[2 * first_slot : 2 * end_slot]
        block >>= 64 - _NGRAM_BITS
        block |= key_prefixes[: len(block_segment_sizes)].repeat(block_segment_sizes)
        for low, high in pairwise(
            [
                start,
                *sort_bounds[(start < sort_bounds) & (sort_bounds < stop)].tolist(),
                stop,
            ]
        ):
            sort_keys[low:high].sort()
        np.equal(block[1:], block[:-1], out=is_repeat[start + 1 : stop])
        block <<= 64 - _NGRAM_BITS
    ngrams += _count_consecutive(is_repeat)
    ngrams[unused] = 0
    return ngrams


def _count_consecutive(flags: np.ndarray) -> np.ndarray:
    """Return the length of the run of true `flags` ending at each position."""
    counts, stride = flags.astype(np.uint8), 1
    while (may_extend := counts[stride:] == stride).any():
        counts = counts.astype(np.min_scalar_type(2 * stride), copy=False)
        counts[stride:] += counts[:-stride] * may_extend.view(np.uint8)
        stride *= 2
    return counts


def _sum_lanes(
    words: np.ndarray,
    lane_bits: int,
    scratch: np.ndarray,
    even_sums: np.ndarray,
    odd_sums: np.ndarray,
) -> None:
    """Sum the even and odd `lane_bits`-wide lanes across rows of `words` into double-width lanes."""
    np.right_shift(words, lane_bits, out=scratch)
    scratch &= (2**64 - 1) // (2**lane_bits + 1)
    for (first, second, *rest), total in (words, even_sums), (scratch, odd_sums):
        np.add(first, second, out=total)
        for row in rest:
            total += row
    even_sums -= np.left_shift(odd_sums, lane_bits, out=scratch[0])


def _majority_vote(
    votes: np.ndarray,
    chunk_starts: np.ndarray,
    first_chunks: np.ndarray,
    feature_counts: np.ndarray,
) -> np.ndarray:
    """Sum group `votes` per chunk in 8-bit lanes, then per line, and return the majority bits."""
    lanes = votes >> np.array([0, 4], np.uint64).reshape(2, 1, 1, 1)
    lanes &= 0x0F0F0F0F0F0F0F0F
    chunk_sums = (
        np.add.reduceat(lanes.reshape(8, -1), chunk_starts, axis=1)
        .T.copy()
        .view(np.uint8)
    )
    dtype = np.min_scalar_type(feature_counts.max(initial=0))
    # Prefix sums overflow into adjacent lanes, but taking their differences cancels the overflow.
    prefix_sums = np.zeros((len(chunk_starts) + 1, 64), dtype).view(np.uint64)
    np.cumsum(chunk_sums.astype(dtype).view(np.uint64), axis=0, out=prefix_sums[1:])
    totals = np.diff(
        prefix_sums.take(np.append(first_chunks, len(chunk_starts)), axis=0), axis=0
    ).view(dtype)
    majority_bits = (totals > (feature_counts // 2).astype(dtype)[:, None]).view(
        np.uint64
    )
    return (majority_bits @ (1 << np.arange(8, dtype=np.uint64))).view(np.int64)
