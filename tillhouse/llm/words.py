"""Vectorised word splitting for batches of texts."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import flatten_bytes, sizes_to_offsets

SPACE = 0x20
# Unicode has no letters or digits beyond its first four planes.
_WORD_CHARACTERS_END = 0x40000


class Words(NamedTuple):
    """Texts as case-folded words. One space follows each word, so a phrase is a single slice."""

    symbols: np.ndarray
    starts: (
        np.ndarray
    )  # Each word's offset in `symbols`, then the offset past the final space.
    firsts: (
        np.ndarray
    )  # The index of each text's first word, then the total word count.

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def phrases(self, first_words: np.ndarray, word_counts: np.ndarray) -> list[bytes]:
        """Return space-separated phrases of consecutive words. `symbols` must be UTF-8 bytes."""
        text = self.symbols.tobytes()
        starts = self.starts[first_words].tolist()
        ends = (self.starts[first_words + word_counts] - 1).tolist()
        return [text[start:end] for start, end in zip(starts, ends)]


def split_words(
    symbols: np.ndarray, offsets: np.ndarray, fold_table: np.ndarray
) -> Words:
    """Split the texts delimited by `offsets` into words. `fold_table` maps separators to spaces."""
    folded = np.insert(fold_table.take(symbols, mode="clip"), offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))
    is_extra_space = folded == SPACE
    is_extra_space[1:] &= is_extra_space[:-1]
    folded = folded[~is_extra_space]
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    starts = np.concatenate([[0], np.flatnonzero(folded == SPACE) + 1])
    return Words(folded, starts, np.searchsorted(starts, offsets))


def byte_folding(separators: bytes) -> np.ndarray:
    """Build a UTF-8 byte lookup table that lowercases A-Z and maps ASCII `separators` to spaces."""
    fold_table = np.array(list(bytes(range(256)).lower()), np.uint8)
    fold_table[list(separators)] = SPACE
    return fold_table


@cache
def character_folding(categories: str) -> np.ndarray:
    """Build a code point lookup table that lowercases the given major Unicode categories (e.g. "LN"
    for letters and numbers) and maps all others to spaces."""
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else SPACE
        )
        for character in map(chr, range(_WORD_CHARACTERS_END))
    )
    return np.fromiter(folded, np.uint32, _WORD_CHARACTERS_END)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null `texts` and the offsets of each text."""
    data, _ = flatten_bytes(texts)
    try:
        joined, sizes = str(data.data, "utf-8"), pc.utf8_length(texts).to_numpy()
    except UnicodeDecodeError:  # Spark does not guarantee that strings are valid UTF-8.
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        joined, sizes = "".join(decoded), np.array([len(text) for text in decoded])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(sizes)
