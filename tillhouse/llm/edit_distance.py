"""Exact edit similarity checks, optimized for the common case of few edits.

In the notation of Myers' bit-parallel algorithm, `rises` and `falls` are the positive and negative
vertical delta vectors (Pv and Mv), and `places` holds the per-character match masks (Peq).
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm import arrays

_ANCHOR, _COLUMNS_AT_ONCE = 12, 64
_MOST_LETTERS, _WORD = 127, 64
# Steps needed for the band to move down one word, since each word lags the one above by a column.
_PHASE = _WORD + 1
_FEWEST_PAIRS = 16
_PAIRS_AT_ONCE = 1 << 15
_WORDS_AT_ONCE = 4096
_MOST_EDITS = 512
_ONE = np.array(1, np.uint64)
_TOP_BIT = np.array(_WORD - 1, np.uint64)
# A word's vertical and horizontal delta vectors (Pv, Mv, Ph, Mh) before its first column.
_INITIAL_STATE = np.array([[2**64 - 1], [0], [0], [0]], np.uint64)


def are_similar(a: str, b: str, min_similarity: float) -> bool:
    """Return whether 1 - Levenshtein distance / the longer length is at least `min_similarity`."""
    max_edits = int((1 - min_similarity) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > max_edits:
        return False
    a, b = _strip_common_affixes(a, b)
    return _aligns_within(a, b, max_edits) or levenshtein(a, b, max_edits) <= max_edits


class PairScreen:
    """Vectorized `are_similar` check for many pairs of `texts`.

    Computes a band of each pair's edit distance matrix in machine words of 64 rows. Each word lags
    the one above by a column, so all words of all pairs advance in lockstep. Values on the final
    diagonal never decrease and grow by at most one per step, so most pairs terminate early.
    """

    def __init__(self, texts: list[str], min_similarity: float):
        self._min_similarity = min_similarity
        self._sizes = np.array([len(text) for text in texts])
        self._first_words = arrays.sizes_to_offsets(self._sizes // _WORD + 2) + 1
        # A common suffix does not change the distance, so the matrix can extend into the padding.
        padded = (text + "\0" * (2 * _WORD - len(text) % _WORD) for text in texts)
        code_points = np.frombuffer(
            "".join(["\0" * _WORD, *padded]).encode("utf-32-le"), "<u4"
        )
        self._base, digits = _encode_as_digits(code_points)
        self._windows = [sliding_window_view(symbols, _PHASE) for symbols in digits]
        self._places = [_places(symbols, self._base + 1) for symbols in digits]

    def passing(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose texts may be similar."""
        is_candidate = np.logical_or(*self.verdicts(a, b))
        return a[is_candidate], b[is_candidate]

    def verdicts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the index pairs that are similar and those that need individual checks."""
        a, b = np.where(self._sizes[a] <= self._sizes[b], (a, b), (b, a))
        max_edits = ((1 - self._min_similarity) * self._sizes[b] + 1e-9).astype(
            np.int64
        )
        feasible = self._sizes[b] - self._sizes[a] <= max_edits
        similar = np.zeros(len(a), bool)
        undecided = feasible & (max_edits > _MOST_EDITS)
        order = np.flatnonzero(feasible & ~undecided)
        order = order[np.lexsort([a[order], self._sizes[a[order]]])]
        for batch in np.array_split(order, len(order) // _PAIRS_AT_ONCE + 1):
            similar[batch], undecided[batch] = self._within(
                a[batch], b[batch], max_edits[batch]
            )
        return similar, undecided

    def _within(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        similar = np.zeros(len(a), bool)
        undecided = np.ones(len(a), bool)
        length_diff = self._sizes[b] - self._sizes[a]
        margin = np.maximum((max_edits - length_diff) // 2, 1)
        words_above = -(-(length_diff + margin) // _PHASE)
        words_below = -(-margin // _PHASE)
        # `top_score` is the matrix value just above the first word of each active band.
        active = np.arange(len(a))
        top_score = np.zeros(len(a), np.int64)
        phase = 0
        first = np.zeros(len(a), np.int64)
        counts = words_below + 1
        state = _INITIAL_STATE.repeat(counts.sum(), axis=1)
        while len(active) >= _FEWEST_PAIRS:
            offsets = arrays.sizes_to_offsets(counts)
            for start, end in arrays.iter_batch_ranges(counts, _WORDS_AT_ONCE):
                pairs = active[start:end]
                batch_state = state[:, offsets[start] : offsets[end]]
                self._advance(
                    batch_state,
                    a[pairs],
                    b[pairs],
                    first[start:end],
                    counts[start:end],
                    phase,
                )
            phase, starts = phase + 1, offsets[:-1]
            prefix_sums = arrays.sizes_to_offsets(
                _popcount_difference(state[:2])
                - _popcount_difference(state[2:] >> _TOP_BIT)
            )
            top_score += _PHASE - prefix_sums[starts]
            word, rows = np.divmod(phase * _PHASE - length_diff[active], _PHASE)
            state_idx = starts + word - first
            row_mask = (_ONE << rows.view(np.uint64)) - _ONE
            edits_left = max_edits[active] - (
                top_score
                + prefix_sums[state_idx]
                + _popcount_difference(state[:2, state_idx] & row_mask)
            )
            similar[active] = edits_left >= np.maximum(
                self._sizes[a[active]] - word * _WORD - rows, 0
            )
            undecided[active] = pending = (edits_left >= 0) & ~similar[active]
            active = active[pending]
            drop_top_word = phase > words_above[active]
            starts = starts[pending] + drop_top_word
            first = first[pending] + drop_top_word
            top_score = top_score[pending] + prefix_sums[starts]
            counts = counts[pending] + 1 - drop_top_word
            state = state.take(
                arrays.concat_ranges(starts, counts), axis=1, mode="clip"
            )
            state[:, np.cumsum(counts) - 1] = _INITIAL_STATE
        return similar, undecided

    def _advance(
        self,
        state: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        first: np.ndarray,
        counts: np.ndarray,
        phase: int,
    ) -> None:
        """Advance `counts` words of each pair, starting at word `first`, by one phase of columns."""
        words = arrays.concat_ranges(first, counts)
        columns = phase * _PHASE - words
        mask_offsets = (self._first_words[a].repeat(counts) + words) * (self._base + 1)
        positions = (self._first_words[b] * _WORD).repeat(counts) + columns
        before_start = np.arange(-columns.min())[:, None] < -columns
        digits = [
            windows[np.minimum(positions, len(windows) - 1)].T.copy()
            for windows in self._windows
        ]
        for symbols in digits:
            # A word matches nothing before its first column, so its state stays unchanged.
            symbols[: len(before_start)][before_start] = self._base
        buffer = arrays.allocate_aligned_rows(11, len(words))
        (
            rises,
            falls,
            h_pos,
            h_neg,
            is_top,
            shifted_pos,
            shifted_neg,
            not_top,
            matches,
            x_vert,
            x_horiz,
        ) = buffer
        buffer[:4], buffer[4:7] = state, words == first.repeat(counts)
        np.bitwise_xor(is_top, _ONE, out=not_top)
        carries = (h_pos[:-1], shifted_pos[1:]), (h_neg[:-1], shifted_neg[1:])
        for column in zip(*digits):
            self._places[0].take(mask_offsets + column[0], mode="clip", out=matches)
            for places, symbols in zip(self._places[1:], column[1:]):
                matches &= places.take(mask_offsets + symbols, mode="clip")
            for deltas_above, carry in carries:
                np.right_shift(deltas_above, _TOP_BIT, out=carry)
            shifted_pos |= is_top
            shifted_neg &= not_top
            # Myers' block step, in place. The shifted horizontal deltas are ORed into the carry bits.
            np.bitwise_or(matches, falls, out=x_vert)
            matches |= shifted_neg
            np.bitwise_and(matches, rises, out=x_horiz)
            x_horiz += rises
            x_horiz ^= rises
            x_horiz |= matches
            np.bitwise_and(x_horiz, rises, out=h_neg)
            x_horiz |= rises
            np.invert(x_horiz, out=h_pos)
            h_pos |= falls
            shifted_pos |= np.add(h_pos, h_pos, out=x_horiz)
            shifted_neg |= np.add(h_neg, h_neg, out=x_horiz)
            np.bitwise_and(shifted_pos, x_vert, out=falls)
            x_vert |= shifted_pos
            np.invert(x_vert, out=rises)
            rises |= shifted_neg
            shifted_pos[0] = 1
        state[:] = buffer[:4]


def _encode_as_digits(code_points: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """Encode `code_points` as dense ids in a small base. Return the base and one array per digit."""
    present = np.zeros(code_points.max() + 1, bool)
    present[code_points] = True
    dense_ids = np.cumsum(present) - 1
    num_distinct = np.count_nonzero(present)
    num_digits = 1 + (num_distinct > _MOST_LETTERS) + (num_distinct > _MOST_LETTERS**2)
    base = math.floor(num_distinct ** (1 / num_digits)) + 1
    return base, [
        (dense_ids // base**i % base).astype(np.uint8)[code_points]
        for i in range(num_digits)
    ]


def _places(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a match mask per word and symbol, with a bit set for each row containing the symbol."""
    words = symbols.reshape(-1, _WORD)
    match_masks = np.zeros(len(words) * alphabet_size, np.uint64)
    offsets = np.arange(min(len(words), 512)).repeat(_WORD) * alphabet_size
    bits = _ONE << np.arange(len(offsets), dtype=np.uint64) % _WORD
    for start in range(0, len(symbols), len(offsets)):
        block = symbols[start : start + len(offsets)]
        np.add.at(
            match_masks[start // _WORD * alphabet_size :],
            offsets[: len(block)] + block,
            bits[: len(block)],
        )
    return match_masks


def _popcount_difference(bits: np.ndarray) -> np.ndarray:
    """Return the popcount of the first row minus that of the second."""
    return np.subtract(*np.bitwise_count(bits), dtype=np.int64)


def levenshtein(a: str, b: str, limit: int | None = None) -> int:
    """Return the edit distance, or some value above `limit` if the distance exceeds it.

    Computes only the band of the matrix reachable within `limit` edits. Values on the final
    diagonal never decrease, so the computation stops as soon as one exceeds the limit.
    """
    b, a = sorted((a, b), key=len)
    limit = len(a) if limit is None else limit
    distance = length_diff = len(a) - len(b)
    margin = (limit - length_diff) // 2 + 1
    match_masks: dict[str, int] = {}
    # The band covers rows `top` to `bottom`, and `top_score` is the matrix value just above it.
    top = bottom = top_score = rises = falls = 0
    for start in range(0, len(b), _COLUMNS_AT_ONCE):
        if distance > limit:
            break
        columns, dropped_rows = b[start : start + _COLUMNS_AT_ONCE], max(
            start - margin - top, 0
        )
        top_score += _sum_vertical_deltas(rises, falls, dropped_rows) + len(columns)
        top, diagonal = top + dropped_rows, start + len(columns) + length_diff
        new_chars = a[bottom : diagonal + margin]
        for pos, character in enumerate(new_chars, bottom):
            match_masks[character] = match_masks.get(character, 0) | 1 << pos
        rises = rises >> dropped_rows | ((1 << len(new_chars)) - 1) << (bottom - top)
        bottom += len(new_chars)
        band_masks = {
            character: match_masks.get(character, 0) >> top
            for character in set(columns)
        }
        rises, falls = _through_columns(
            columns, band_masks, rises, falls >> dropped_rows, bottom - top
        )
        distance = top_score + _sum_vertical_deltas(rises, falls, diagonal - top)
    return distance


def _through_columns(
    columns: str, places: dict[str, int], rises: int, falls: int, rows: int
) -> tuple[int, int]:
    """Advance the vertical deltas of a band of `rows` rows through `columns` (Myers, JACM 1999)."""
    row_mask = (1 << rows) - 1
    for character in columns:
        matches = places[character] | falls
        diag_zero = (((matches & rises) + rises) ^ rises) | matches
        shifted_pos = (falls | row_mask ^ (diag_zero | rises)) << 1 | 1
        shifted_neg = (rises & diag_zero) << 1
        rises = (shifted_neg | row_mask ^ (diag_zero | shifted_pos)) & row_mask
        falls = shifted_pos & diag_zero & row_mask
    return rises, falls


def _sum_vertical_deltas(rises: int, falls: int, rows: int) -> int:
    """Return the net change in the matrix value over the first `rows` rows."""
    row_mask = (1 << rows) - 1
    return (rises & row_mask).bit_count() - (falls & row_mask).bit_count()


def _aligns_within(a: str, b: str, max_edits: int) -> bool:
    """Return whether splitting at common substrings proves the distance is at most `max_edits`."""
    segments = [(a, b)]
    upper_bound = max(len(a), len(b))
    for a, b in segments:
        if upper_bound <= max_edits:
            break
        if split := _find_shared_anchor(a, b):
            upper_bound -= max(len(a), len(b))
            for half in (a[: split[0]], b[: split[1]]), (a[split[0] :], b[split[1] :]):
                segments.append(_strip_common_affixes(*half))
                upper_bound += max(map(len, segments[-1]))
    return upper_bound <= max_edits


def _find_shared_anchor(a: str, b: str) -> tuple[int, int] | None:
    """Return the offsets of a substring near the middle of `a` and of its nearest match in `b`."""
    for start in range(len(a) // 2, len(a) - _ANCHOR + 1, _ANCHOR)[:8]:
        anchor = a[start : start + _ANCHOR]
        matches = {b.find(anchor, start), b.rfind(anchor, 0, start + _ANCHOR)} - {-1}
        if matches:
            return start, min(matches, key=lambda pos: abs(pos - start))
    return None


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    for _ in ("prefix", "suffix"):
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (
                (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
            )
        a, b = a[low:][::-1], b[low:][::-1]
    return a, b
