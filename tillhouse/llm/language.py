"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its hashed prefixes, suffixes and character n-grams, plus lexicon membership.
Learned transitions allow language switches, but discourage them for a single ambiguous word. Labels
are per document, so training concatenates passages in different languages into code-switched chains.
"""

import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays, crf
from tillhouse.llm.documents import apply_text_udf, text_or_empty
from tillhouse.llm.words import SPACE, character_folding, to_code_points

UNDETERMINED = "und"

LONGEST_GRAM = 3
LONGEST_AFFIX = 4
FEATURE_BITS = 17
LEXICON_WORDS, LEXICON_MIN_COUNT = 5000, 3

_RUNS_PER_STEP = 192
_RUNS_PER_CHAIN = 3
_LONGEST_RUN = 24
_WORD_RATE, _TRANSITION_RATE = 0.05, 0.2
_SLICE_BYTES_TIMES_LANGUAGES = 1 << 23
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, length: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends on the number of languages, not on the corpus size."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray  # Whether each lexicon word is common in each language.
    weights: np.ndarray  # Shape: (languages, features).
    transitions: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize to a pickle-free NumPy archive, so that loading it cannot execute code."""
        lexicon_bytes, offsets = arrays.flatten_bytes(self.lexicon)
        encoded_fields = {
            "languages": np.array(self.languages, str),
            "lexicon": lexicon_bytes,
            "offsets": offsets,
        }
        np.savez_compressed(buffer := io.BytesIO(), **vars(self) | encoded_fields)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "LanguageModel":
        with np.load(io.BytesIO(content)) as archive:
            return cls(
                archive["languages"].tolist(),
                arrays.to_binary_array(archive["lexicon"], archive["offsets"]),
                archive["listed"],
                archive["weights"],
                archive["transitions"],
            )


class _TokenizedTexts(NamedTuple):
    distinct: pa.Array  # Distinct words, lower-cased and encoded as UTF-32.
    kinds: np.ndarray  # Each word's index in `distinct`.
    starts: np.ndarray  # Each word's offset within its text, in code points.
    sizes: np.ndarray
    counts: np.ndarray  # Number of words per text.


def fit_language_model(
    labelled_docs: DataFrame,
    passages_per_language: int = 1000,
    max_passages: int = 20_000,
    passage_chars: int = 600,
    steps: int = 200,
) -> LanguageModel:
    """Train a model using only the `text` and `lang` columns of `labelled_docs`.

    The training sample is bounded: one passage of up to `passage_chars` from each of about
    `passages_per_language` documents per language, capped at `max_passages` in total. Documents and
    passages are selected by text hash, so the sample is independent of partitioning and duplicates
    count once. Rows with a null `lang` or no letters are skipped; if none remain, the model has no
    languages.
    """
    sample = _sample_passages(
        labelled_docs, passages_per_language, max_passages, passage_chars
    )
    words = _tokenize(pa.array([row.passage for row in sample], pa.string()))
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    labels = np.repeat(labels, words.counts)
    n_languages = len(languages)
    model = LanguageModel(
        languages.tolist(),
        *_build_lexicon(words, labels, n_languages),
        weights=np.zeros((n_languages, (1 << FEATURE_BITS) + n_languages), np.float32),
        transitions=np.zeros((n_languages, n_languages)),
    )
    if n_languages > 1:
        _train(model, words, labels, steps)
    arrays.release_memory()
    return model


def detect_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct of `lang`, `score` and `spans` for the `text` column; see `with_language`."""
    broadcast_model = spark.sparkContext.broadcast(model)
    slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)
    return apply_text_udf(
        spark,
        lambda texts: label_texts(texts, broadcast_model.value),
        _RESULT_SCHEMA,
        slice_bytes,
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans`, predicted from each row's full `text`.

    `lang_spans` holds the start, length (both in characters) and `lang` of each run of words in one
    language. `lang_pred` is the language with the largest expected fraction of the words, and
    `score` is that fraction. Ties are broken by language name in ascending order.

    Null texts and texts without letters get "und" with score 0, as do all texts if the model has no
    languages. Rows are labelled independently, so ids and duplicates have no effect. Existing
    columns with these three names are overwritten; others are unchanged. Empty input gives empty
    output.
    """
    prediction = detect_language(docs.sparkSession, model)
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "lang_spans": prediction["spans"],
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, in which one language covers at least `min_score` of the words.

    If the model has no languages, only texts without letters are dropped.
    """
    docs_with_letters = docs.filter(text_or_empty().rlike(r"\p{L}"))
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.filter(
        detect_language(docs.sparkSession, model)["score"] >= min_score
    )


def label_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Label each word by its marginal probabilities, and aggregate the results per text."""
    language_names = pa.array([*model.languages, UNDETERMINED])
    words = _tokenize(texts if model.languages else pa.repeat("", len(texts)))
    text_labels = np.full(len(texts), len(model.languages))
    text_scores = np.zeros(len(texts))
    word_labels = np.zeros(0, np.int64)
    if len(words.kinds):
        emissions = _compute_scores(
            model, *_extract_features(words.distinct, model)
        ).take(words.kinds, axis=0)
        marginals, _ = crf.forward_backward(emissions, words.counts, model.transitions)
        word_labels = marginals.argmax(axis=1)
        nonempty = np.flatnonzero(words.counts)
        totals = np.add.reduceat(
            marginals, arrays.sizes_to_offsets(words.counts)[nonempty], dtype=float
        )
        text_labels[nonempty], text_scores[nonempty] = totals.argmax(
            axis=1
        ), totals.max(axis=1) / totals.sum(axis=1)
    text_ids = arrays.segment_ids(words.counts)
    first_words, run_lengths = arrays.find_runs(text_ids, word_labels)
    starts = words.starts[first_words]
    last_words = first_words + run_lengths - 1
    lengths = words.starts[last_words] + words.sizes[last_words] - starts
    spans = arrays.to_struct_array(
        start=starts, length=lengths, lang=language_names.take(word_labels[first_words])
    )
    spans = arrays.to_list_array(spans, text_ids[first_words], len(texts))
    return arrays.to_struct_array(
        lang=language_names.take(text_labels), score=text_scores, spans=spans
    )


def _sample_passages(
    labelled_docs: DataFrame, per_language: int, max_passages: int, passage_chars: int
) -> list[Row]:
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    language_counts = valid_docs.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("count")
    )
    # The sample cannot contain more languages than passages, which bounds the broadcast size.
    language_counts = F.broadcast(
        language_counts.orderBy(F.desc("count"), "lang").limit(max_passages)
    )
    # Estimate each text's rank in a random ordering of its language from its hash, without sorting.
    approx_rank = (
        F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53) * F.col("count")
    )
    start = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    )
    passage = F.make_valid_utf8(F.substring("text", start + 1, passage_chars))
    return (
        valid_docs.join(language_counts, "lang")
        .filter(approx_rank < per_language)
        .select(approx_rank.alias("turn"), "lang", passage.alias("passage"))
        .filter(F.col("passage").rlike(r"\p{L}"))
        .distinct()
        .orderBy("turn", "lang")
        .take(max_passages)
    )


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into words: runs of Unicode letters and marks with at least one letter."""
    code_points, offsets = to_code_points(texts)
    code_points = np.insert(code_points, offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))
    folded = character_folding("LM").take(code_points, mode="clip")
    boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
    is_letter = (character_folding("L") != SPACE).take(code_points, mode="clip")
    word_indices = 2 * np.flatnonzero(
        np.logical_or.reduceat(is_letter, boundaries[::2])
    )
    words_and_gaps = arrays.to_binary_array(folded, np.append(boundaries, len(folded)))
    words = words_and_gaps.take(word_indices).dictionary_encode()
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    counts = np.diff(np.searchsorted(starts, offsets))
    relative_starts = starts - np.repeat(offsets[:-1], counts)
    return _TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        relative_starts,
        ends - starts,
        counts,
    )


def _build_lexicon(
    words: _TokenizedTexts, labels: np.ndarray, n_languages: int
) -> tuple[pa.Array, np.ndarray]:
    """Select each language's most frequent words, excluding those far more common in others."""
    total_counts = np.bincount(words.kinds, minlength=len(words.distinct))
    in_lexicon = np.zeros((len(total_counts), n_languages), bool)
    for language in range(n_languages):
        counts = np.bincount(
            words.kinds[labels == language], minlength=len(total_counts)
        )
        counts[2 * n_languages * counts < total_counts] = 0
        top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        in_lexicon[top_words, language] = counts[top_words] >= LEXICON_MIN_COUNT
    word_ids = np.flatnonzero(in_lexicon.any(axis=1))
    return words.distinct.take(word_ids), in_lexicon[word_ids]


def _extract_features(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of `words` as parallel arrays of word indices and weight columns."""
    data, offsets = arrays.flatten_bytes(words)
    code_points = data.view("<u4")
    starts = offsets[:-1] // 4
    ends = offsets[1:] // 4
    char_to_word = arrays.segment_ids(ends - starts)
    features = []
    for size in range(1, LONGEST_AFFIX + 1):
        ngrams = arrays.hash_ngrams(code_points, size)
        long_enough = np.flatnonzero(ends - starts >= size)
        features.append((long_enough, arrays.mix(ngrams[starts[long_enough]] + 1)))
        features.append((long_enough, arrays.mix(ngrams[ends[long_enough] - size] + 2)))
        if size <= LONGEST_GRAM:
            within_word = np.flatnonzero(
                char_to_word[: len(ngrams)] == char_to_word[size - 1 :]
            )
            features.append((char_to_word[within_word], ngrams[within_word]))
    word_ids, hashes = zip(*features)
    feature_ids = (np.concatenate(hashes) >> 64 - FEATURE_BITS).view(np.int64)

    lexicon_indices = pc.index_in(words, model.lexicon).fill_null(-1).to_numpy()
    known_words = np.flatnonzero(lexicon_indices >= 0)
    known_indices, language_ids = np.nonzero(model.listed[lexicon_indices[known_words]])
    return (
        np.concatenate([*word_ids, known_words[known_indices]]),
        np.concatenate([feature_ids, (1 << FEATURE_BITS) + language_ids]),
    )


def _compute_scores(
    model: LanguageModel, word_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    language_scores = [
        np.bincount(word_ids, weights[feature_ids]) for weights in model.weights
    ]
    return np.stack(language_scores, axis=1, dtype=np.float32)


def _train(
    model: LanguageModel, words: _TokenizedTexts, labels: np.ndarray, steps: int
) -> None:
    """Maximize the conditional likelihood with AdaGrad, sampling new chains at each step."""
    rng = np.random.default_rng(0)
    offsets = arrays.sizes_to_offsets(words.counts)
    weight_accum, transition_accum = map(
        np.ones_like, (model.weights, model.transitions)
    )
    for _ in range(steps):
        starts = rng.integers(len(labels), size=_RUNS_PER_STEP)
        remaining_words = offsets[np.searchsorted(offsets, starts, "right")] - starts
        run_lengths = np.minimum(
            rng.integers(1, _LONGEST_RUN + 1, len(starts)), remaining_words
        )
        sampled = arrays.concat_ranges(starts, run_lengths)
        chain_lengths = run_lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)

        word_ids, feature_ids = _extract_features(
            words.distinct.take(words.kinds[sampled]), model
        )
        scores = _compute_scores(model, word_ids, feature_ids)
        score_grad, transition_grad = crf.compute_gradients(
            scores, chain_lengths, model.transitions, labels[sampled]
        )
        active_features, inverse = np.unique(feature_ids, return_inverse=True)
        weight_grad = np.stack(
            [np.bincount(inverse, column[word_ids]) for column in score_grad.T]
        )

        weight_accum[:, active_features] += weight_grad**2
        model.weights[:, active_features] += (
            _WORD_RATE * weight_grad / np.sqrt(weight_accum[:, active_features])
        )
        transition_accum += transition_grad**2
        model.transitions[:] += (
            _TRANSITION_RATE * transition_grad / np.sqrt(transition_accum)
        )
