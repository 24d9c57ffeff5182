"""Pretrained tokenizers, loaded once and shipped to the tasks that use them."""

import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from importlib import metadata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tillhouse.llm import arrays

# Per-worker token ID cache limits: word count and bytes per word. Other words are re-encoded.
REMEMBERED_WORDS, _REMEMBERED_BYTES = 500_000, 32
_SLICE_BYTES, _ENCODE_BYTES = 4 << 20, 1 << 12

_IS_VISIBLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))
# ASCII letters and the UTF-8 lead bytes of U+00C0 to U+07FF, none of which is whitespace.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xE0)]
)

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The concatenated token IDs of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tokenizer:
    """A pretrained tokenizer that encodes without special tokens, truncation or padding."""

    library: str
    content: bytes = field(repr=False)
    wordwise: bool = False

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, wordwise: bool = False
    ) -> "Tokenizer":
        """Load a `.json` or `.model` file from `folder`, which defaults to $TOKENIZER_DIR.

        Set `wordwise` if a `.json` tokenizer never uses context across the space before a word, as
        with byte-level BPE using the standard split pattern or BPE with end-of-word markers. Each
        distinct word is then encoded only once, which gives the same IDs several times faster.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(_LIBRARIES[path.suffix], path.read_bytes(), wordwise)

    @property
    def version(self) -> str:
        """A digest of everything that affects token IDs: vocabulary, library version and mode."""
        release = f"{self.library} {metadata.version(self.library)} {self.wordwise}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-null `texts`, returning concatenated token IDs and per-text token counts."""
        return _encode_in_chunks(_build_encoder(self), texts, _SLICE_BYTES)


class _JsonEncoder:
    def __init__(self, content: bytes):
        # Spark already runs one task per core, so disable the library's own threading.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def one_by_one(self, texts: pa.Array) -> Encoded:
        encodings = self._model.encode_batch_fast(
            _decode_strings(texts), add_special_tokens=False
        )
        return _flatten_token_ids([encoding.ids for encoding in encodings])

    def word_by_word(self, texts: pa.Array) -> Encoded:
        data, offsets = arrays.flatten_bytes(texts)
        spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        # Do not split inside a run of whitespace, where the split pattern uses a lookahead.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = (
            _IS_VISIBLE_ASCII[data[spaces - 1]] | _STARTS_WORD[data[spaces + 1]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = arrays.flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        token_ids = pa.concat_arrays([self._known_ids, new_ids]).take(indices)

        cacheable = np.flatnonzero(
            pc.binary_length(new_words).to_numpy() <= _REMEMBERED_BYTES
        )
        if len(cacheable := cacheable[: REMEMBERED_WORDS - len(self._known_words)]):
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.take(cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.take(cacheable)]
            )
        return token_ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(words)
        first, second = (data.take(offsets[:-1] + i, mode="clip") for i in (0, 1))
        is_joinable = (
            (np.diff(offsets) > 1) & (first == ord(" ")) & _STARTS_WORD[second]
        )
        encoded = []
        for mask, encode in (
            (~is_joinable, self.one_by_one),
            (is_joinable, self._as_one_text),
        ):
            ids, counts = _encode_in_chunks(encode, words.filter(mask), _ENCODE_BYTES)
            encoded.append(arrays.to_binary_array(ids, arrays.sizes_to_offsets(counts)))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_joinable, kind="stable"))
        )

    def _as_one_text(self, words: pa.Array) -> Encoded:
        """Encode words that start with a space and a letter as one string, halving the cost."""
        words = _decode_strings(words)
        encoding = self._model.encode("".join(words), add_special_tokens=False)
        token_ends = [end for _, end in encoding.offsets]
        word_ends = arrays.sizes_to_offsets(list(map(len, words)))
        return np.array(encoding.ids, "<u4"), np.diff(
            np.searchsorted(token_ends, word_ends, "right")
        )


@lru_cache(maxsize=1)
def _build_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Encoded]:
    if tokenizer.library == "sentencepiece":
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda texts: _flatten_token_ids(
            model.encode(_decode_strings(texts), num_threads=1)
        )
    encoder = _JsonEncoder(tokenizer.content)
    return encoder.word_by_word if tokenizer.wordwise else encoder.one_by_one


def _encode_in_chunks(
    encode: Callable[[pa.Array], Encoded], texts: pa.Array, chunk_bytes: int
) -> Encoded:
    ids, counts = zip(*map(encode, arrays.slice_by_bytes(texts, chunk_bytes)))
    return np.concatenate(ids), np.concatenate(counts)


def _flatten_token_ids(rows: Sequence[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(rows), "<u4"), np.fromiter(
        map(len, rows), np.int64
    )


def _decode_strings(texts: pa.Array) -> list[str]:
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]
