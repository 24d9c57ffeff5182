"""Longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT).

See Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). Texts are treated as cyclic, so no sentinel is needed.
"""

import numpy as np

from tillhouse.llm.arrays import find_runs


def compute_substring_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position, shared by positions whose next `length` bytes are equal."""
    suffix_array = build_suffix_array(text, length)
    lcp = build_lcp_array(text[suffix_array - 1], length)
    classes = np.empty(len(text), np.int64)
    classes[suffix_array] = np.cumsum(lcp < length) - 1
    return classes


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of `text`, sorted on at least the first `depth` bytes of each suffix.

    Each pass packs as many ranks from the previous pass as fit into a 64-bit sort key.
    """
    size = len(text)
    ranks = text.astype(np.uint64)
    rank_bits = 8
    prefix_len = 1
    while True:
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_len))
        cyclic_ranks = np.resize(ranks, size + ranks_per_key * prefix_len)
        for i in range(1, ranks_per_key):
            ranks <<= rank_bits
            ranks |= cyclic_ranks[i * prefix_len : i * prefix_len + size]
        order = np.argsort(ranks)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return order
        keys = ranks[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)
        rank_bits = size.bit_length()


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp` bytes.

    Suffixes with a common prefix form an interval. Step n extends the n-byte prefixes backwards by
    every possible byte. If a new interval ends at an unvisited boundary, the LCP there is exactly
    n. Only those intervals are extended further, so there is at most one per suffix. Boundaries
    still unvisited after `max_lcp` steps mark repeats of at least that length.
    """
    size = len(bwt)
    lf_mapping, prev_occurrence, next_occurrence = _build_lf_mapping(bwt)
    lcp = np.full(size + 1, max_lcp)
    lcp[[0, size]] = 0
    starts = np.array([0])
    ends = np.array([size])
    indices = np.arange(size)
    for prefix_len in range(max_lcp):
        if not len(starts):
            break
        sizes = ends - starts
        cumulative_sizes = sizes.cumsum()
        interval_ids = indices[: len(sizes)].repeat(sizes)
        rows = (ends - cumulative_sizes)[interval_ids] + indices[: cumulative_sizes[-1]]
        first_rows = rows.compress(prev_occurrence[rows] < starts[interval_ids])
        last_rows = rows.compress(next_occurrence[rows] >= ends[interval_ids])
        # The new intervals do not overlap, so sorting pairs each start with its end.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_unvisited = lcp[ends] == max_lcp
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        lcp[ends] = prefix_len
    return lcp[:size]


def _build_lf_mapping(bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last-to-first (LF) mapping and each BWT byte's previous and next occurrence."""
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int64)
    lf_mapping[order] = np.arange(size)
    prev_occurrence[order[1:]], next_occurrence[order[:-1]] = order[:-1], order[1:]
    starts, counts = find_runs(bwt[order])
    prev_occurrence[order[starts]], next_occurrence[order[starts + counts - 1]] = (
        -1,
        size,
    )
    return lf_mapping, prev_occurrence, next_occurrence
