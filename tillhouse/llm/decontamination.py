"""Detect benchmark contamination in training documents using winnowing.

Winnowing keeps only the minimum k-gram hash of each window of words. A document and a benchmark
item that share a window therefore share its fingerprint, although adjacent windows usually select
the same one. See Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).

Both sides are joined on fingerprint. Each candidate is then expanded to the full windows that
selected it, which are compared word for word. The corpus is scanned once and its texts are never
shuffled: a bitmap of bounded size filters out fingerprints that cannot match before the join.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    let,
    apply_text_udf,
    stored,
    wrap_rows,
)
from tillhouse.llm.words import byte_folding, split_words
from tillhouse.operators.skew import salted_group_join

# Cap the bitmap at 32 MiB. A very large benchmark only sends more false positives to the join.
MAX_FILTER_BITS = 1 << 28

_NORMALIZATION_TABLE = byte_folding(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_WINNOW_SCHEMA = "n_words long, picks array<struct<fingerprint: long, start: long, size: int, words: binary>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find where each row of `docs` shares `window` consecutive words with a `benchmark` item.

    Returns `doc_id`, `n_words`, the maximal `spans` (start, length) of matched words, and the sorted
    matching `item_ids`. Words are runs of ASCII letters, digits and non-ASCII characters, with A to
    Z lowercased. An item shorter than `window` counts as one window. `gram` affects only performance.

    Null and empty texts have no words and match nothing. Duplicate documents each get a result row.
    A duplicate `item_id` is listed once and a null one is omitted, but their words still match.
    Other columns are ignored. Empty `docs` yields no rows, and an empty `benchmark` no matches.
    """
    word_counts, overlaps = _find_overlaps(docs, benchmark, window, gram)
    return word_counts.join(overlaps, DOC_KEY, "left").select(
        "doc_id",
        "n_words",
        F.coalesce(_windows_to_spans(F.col("windows")), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return the rows of `docs`, with all columns, for which `find_contamination` finds no match."""
    _, overlaps = _find_overlaps(docs, benchmark, window, gram)
    contaminated = stored(overlaps.select(DOC_KEY))
    return wrap_rows(docs).join(contaminated, DOC_KEY, "left_anti").select("row.*")


def winnow(
    texts: pa.Array,
    window_sizes: Sequence[int],
    gram: int,
    bitmap: np.ndarray | None = None,
) -> pa.Array:
    """Return each text's word count and `picks`: its selected fingerprints with their windows.

    With a `bitmap`, texts are scanned at all `window_sizes` and only fingerprints in the bitmap are
    kept. Without one, texts are treated as benchmark items and each uses the largest size that fits.
    """
    words = split_words(*arrays.flatten_bytes(texts), _NORMALIZATION_TABLE)
    word_hashes = arrays.hash_spans(
        words.symbols, words.starts[:-1], np.diff(words.starts) - 1
    )
    word_text_ids = arrays.segment_ids(words.counts)
    picks = [np.zeros((5, 0), np.int64)]
    for size in window_sizes:
        k = min(gram, size)
        min_hashes = arrays.sliding_min(
            arrays.hash_ngrams(word_hashes, k), size - k + 1
        )
        start_text_ids = word_text_ids[: len(min_hashes)]
        end_text_ids = word_text_ids[size - 1 :]
        starts, num_windows = arrays.find_runs(min_hashes, start_text_ids, end_text_ids)
        text_ids = start_text_ids[starts]
        fingerprints = arrays.mix(min_hashes[starts] + size).view(np.int64)
        if bitmap is None:
            keep_mask = np.minimum(words.counts[text_ids], max(window_sizes)) == size
        else:
            keep_mask = (
                bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63) & 1
                == 1
            )
        keep_mask &= text_ids == end_text_ids[starts]
        columns = (
            text_ids,
            fingerprints,
            starts,
            num_windows,
            np.full(len(starts), size),
        )
        picks.append(np.stack([column[keep_mask] for column in columns]))
    picks = np.concatenate(picks, axis=1)
    text_ids, fingerprints, starts, num_windows, size = picks[
        :, np.argsort(picks[0], kind="stable")
    ]
    pick_structs = arrays.to_struct_array(
        fingerprint=fingerprints,
        start=starts - words.firsts[text_ids],
        size=size.astype(np.int32),
        words=pa.array(words.phrases(starts, num_windows + size - 1), pa.binary()),
    )
    return arrays.to_struct_array(
        n_words=words.counts,
        picks=arrays.to_list_array(pick_structs, text_ids, len(texts)),
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents, and `windows` and `item_ids` for those with matches."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be positive")
    spark = docs.sparkSession
    winnowed = apply_text_udf(
        spark, lambda texts: winnow(texts, range(1, window + 1), gram), _WINNOW_SCHEMA
    )
    item_picks = stored(benchmark.select("item_id", F.inline(winnowed["picks"])))
    num_picks, window_sizes = item_picks.agg(
        F.count("*"), F.collect_set("size")
    ).first()
    bitmap = spark.sparkContext.broadcast(
        _build_fingerprint_bitmap(item_picks, num_picks)
    )

    winnowed = apply_text_udf(
        spark,
        lambda texts: winnow(texts, window_sizes, gram, bitmap.value),
        _WINNOW_SCHEMA,
    )
    winnowed_docs = docs.select(
        "doc_id", *doc_key_columns(), winnowed.alias("winnowed")
    )
    winnowed_docs = stored(winnowed_docs.select("doc_id", *DOC_KEY, "winnowed.*"))
    doc_picks = winnowed_docs.select(*DOC_KEY, F.inline("picks"))
    hit_counts = stored(
        doc_picks.groupBy("fingerprint")
        .agg(F.count("*").alias("members"))
        .join(item_picks, "fingerprint", "left_semi")
    )
    # Collect a window's item ids into one row, as the result for any matching document does anyway.
    item_windows = stored(
        _explode_windows(item_picks)
        .groupBy("fingerprint", "window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .join(hit_counts, "fingerprint")
    )
    doc_windows = _explode_windows(
        salted_group_join(doc_picks, hit_counts, ["fingerprint"], DOC_KEY).drop(
            "members"
        )
    )
    matches = salted_group_join(
        doc_windows, item_windows, ["fingerprint", "window"], DOC_KEY
    )
    overlaps = matches.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("start", "size")).alias("windows"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return winnowed_docs.drop("picks"), overlaps


def _build_fingerprint_bitmap(item_picks: DataFrame, num_picks: int) -> np.ndarray:
    bitmap = np.zeros(min(16 * num_picks + 1, MAX_FILTER_BITS // 64), np.int64)
    slot_bits = (
        item_picks.groupBy(
            F.pmod(F.shiftright("fingerprint", 6), F.lit(len(bitmap))).alias("slot")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bitmap


def _explode_windows(picks: DataFrame) -> DataFrame:
    """Expand each fingerprint into one row per `window` that selected it, with its own `start`."""

    def sliding_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - F.col("size") + 1)
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, "size"))
        )

    window_generator = F.posexplode(
        let(F.split(F.col("words").cast("string"), " "), sliding_windows)
    )
    exploded = picks.select("*", window_generator.alias("shift", "window"))
    return exploded.withColumn("start", F.col("start") + F.col("shift")).drop(
        "words", "shift"
    )


def _windows_to_spans(windows: Column) -> Column:
    def word_positions(window: Column) -> Column:
        return F.sequence(window["start"], window["start"] + window["size"] - 1)

    def merge_consecutive(positions: Column) -> Column:
        starts = F.array_except(positions, F.transform(positions, lambda pos: pos + 1))
        ends = F.array_except(positions, F.transform(positions, lambda pos: pos - 1))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start + 1).alias("length")
            ),
        )

    return let(
        F.sort_array(F.array_distinct(F.flatten(F.transform(windows, word_positions)))),
        merge_consecutive,
    )
