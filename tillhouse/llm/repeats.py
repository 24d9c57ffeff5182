"""Exact substring deduplication across documents, using suffix arrays.

A whole corpus is too large to index in one task. A *window* is a substring of the minimum length,
and its *anchor* (minimizer) is the smallest hash among its substrings of half that length. Equal
windows have equal anchors, so the index can be partitioned by anchor without missing a match:

1. Documents are partitioned into blocks. Each block emits its *runs*: consecutive windows that
   share an anchor.
2. Runs are shuffled by anchor, without their text. A run with a unique anchor cannot match another
   document and is dropped.
3. The remaining runs are joined to their text and shuffled to shards as *segments*. Each shard
   sorts their suffixes, derives common prefixes up to the minimum length from the Burrows-Wheeler
   transform, and so finds the first document containing each window.
4. Matches are sent back to the blocks, which remove the repeated spans.

An anchor that is frequent within a block or overall is a *hot* key. Its runs are salted in step 2.
In step 3, each block deduplicates them and emits individual windows, keyed by their own hash. Each
task thus receives only a few records per block for a passage, however many documents contain it.

Records are shuffled as compressed messages, one row per sender and receiver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.burrows_wheeler import compute_substring_classes
from tillhouse.llm.dealing import partition_texts
from tillhouse.llm.documents import doc_rank, ship_library, stored, text_or_empty

# Run counts at which an anchor becomes hot. These affect work distribution, never the result.
HOT_IN_BLOCK, HOT_OVERALL = 32, 4096

_RUN_WINDOWS, _ROW_BYTES = 255, 64
_SCAN_BYTES = 1 << 15
_INDEX_BYTES = 3 << 14
_WINDOWS_AT_ONCE = 1 << 18

# `start` is an offset into the block's text. If `like` points to a different offset, the record
# duplicates the bytes at that offset and is shuffled without its text.
_RUN_DTYPE = np.dtype([("key", "u8"), ("start", "u4"), ("windows", "u1"), ("hot", "?")])
_MATCH_DTYPE = np.dtype([("start", "u4"), ("windows", "u1"), ("like", "u4")])
_SEGMENT_DTYPE = np.dtype([("key", "u8"), ("doc", "i8"), *_MATCH_DTYPE.descr])

_MESSAGE_SCHEMA = "receiver long, sender long, records binary, text binary, weight long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 50, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that occur in a document with a smaller id.

    Returns, for each row, `doc_id`, `n_bytes`, the maximal removed `spans` (start, length) in UTF-8
    bytes, and the `kept` bytes, which may be cut mid-character. Matches are computed on the
    original input and never cross document boundaries. Each task holds about `block_bytes` of text
    at a time.

    Nothing is removed from null or short text. Repeats within a text or between rows with the same
    id are not treated as matches, and null ids sort last. Other columns are ignored, and empty
    input returns an empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    ship_library(docs.sparkSession)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.col("doc_id").cast("long"), doc_rank(), text_or_empty().alias("text")
    )
    row_bytes = F.octet_length("text").cast("long") + _ROW_BYTES
    texts, n_blocks = partition_texts(
        texts, "block", row_bytes, block_bytes, min_parts=n_partitions
    )
    blocks = texts.groupBy("block")

    runs = blocks.applyInArrow(
        lambda rows: _emit_runs(_TextBlock(rows), min_length, n_blocks), _MESSAGE_SCHEMA
    )
    shared_runs = stored(
        runs.groupBy("receiver").applyInArrow(
            lambda messages: _filter_shared_runs(messages, min_length), _MESSAGE_SCHEMA
        )
    )
    n_shards = max(
        n_partitions,
        (shared_runs.agg(F.sum("weight")).first()[0] or 0) // block_bytes + 1,
    )
    segments = blocks.cogroup(shared_runs.groupBy("receiver")).applyInArrow(
        lambda rows, messages: _emit_segments(
            _TextBlock(rows), messages, min_length, n_shards
        ),
        _MESSAGE_SCHEMA,
    )
    matches = segments.groupBy("receiver").applyInArrow(
        lambda messages: _match_segments(messages, min_length), _MESSAGE_SCHEMA
    )
    return blocks.cogroup(stored(matches).groupBy("receiver")).applyInArrow(
        lambda rows, messages: _remove_repeated_spans(
            _TextBlock(rows), messages, min_length
        ),
        _RESULT_SCHEMA,
    )


class _TextBlock:
    """A block's texts, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_rank", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.ids = rows["doc_id"]
        self.ranks = rows["doc_rank"].to_numpy()
        self.text, self.offsets = arrays.flatten_bytes(rows["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def bytes_of(self, segments: np.ndarray, window_size: int) -> pa.Array:
        text = self.text.tobytes()
        spans = zip(segments["start"].tolist(), segments["windows"].tolist())
        return pa.array(
            [text[start : start + n + window_size - 1] for start, n in spans],
            pa.large_binary(),
        )


def _emit_runs(block: _TextBlock, window_size: int, n_buckets: int) -> pa.Table:
    runs = _find_anchored_runs(block, window_size)
    runs = runs.take(np.argsort(runs["key"]))
    group_starts, counts = arrays.find_runs(runs["key"])
    runs["hot"] = np.repeat(counts >= HOT_IN_BLOCK, counts)
    # Leave one run unsalted to mark the anchor as hot in its bucket. The rest need no co-location.
    needs_salt = runs["hot"].copy()
    needs_salt[group_starts] = False
    runs["key"][needs_salt] = arrays.mix(
        runs["key"][needs_salt] + runs["start"][needs_salt] + block.number
    )
    return _pack_messages(runs, runs["key"] % n_buckets, block.number)


def _find_anchored_runs(block: _TextBlock, window_size: int) -> np.ndarray:
    ngram_size = window_size // 2 + 1
    anchor_starts = []
    anchors = []
    for scan_start in range(0, len(block.text) - window_size + 1, _SCAN_BYTES):
        hashes = arrays.hash_ngrams(
            block.text[scan_start : scan_start + _SCAN_BYTES + window_size - 1],
            ngram_size,
        )
        min_hashes = arrays.sliding_min(hashes, window_size - ngram_size + 1)
        run_starts, _ = arrays.find_runs(min_hashes)
        anchor_starts.append(run_starts + scan_start)
        anchors.append(min_hashes[run_starts])
    if not anchor_starts:
        return np.zeros(0, _RUN_DTYPE)
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)
    windows_end = np.maximum(block.offsets[1:] - window_size + 1, block.offsets[:-1])
    bounds = np.sort(np.concatenate([anchor_starts, block.offsets, windows_end]))
    bounds = bounds[arrays.find_runs(bounds)[0]]
    starts = bounds[:-1]
    within_doc = starts < windows_end[block.row_at(starts)]
    run_ids, offsets, window_counts = arrays.split_segments(
        np.diff(bounds) * within_doc, _RUN_WINDOWS
    )
    starts = starts[run_ids] + offsets
    keys = arrays.mix(anchors[np.searchsorted(anchor_starts, starts, "right") - 1])
    return _build_records(_RUN_DTYPE, key=keys, start=starts, windows=window_counts)


def _filter_shared_runs(messages: pa.Table, window_size: int) -> pa.Table:
    runs, senders = _unpack_messages(messages, _RUN_DTYPE)
    order = np.argsort(runs["key"])
    group_starts, counts = arrays.find_runs(runs["key"][order])
    is_hot = np.logical_or.reduceat(runs["hot"][order], group_starts) | (
        counts >= HOT_OVERALL
    )
    runs["hot"][order] = np.repeat(is_hot, counts)
    shared_indices = order[np.repeat(is_hot | (counts > 1), counts)]
    runs = runs.take(shared_indices)
    # Keys are only used for routing from here on. Anchors that collide on 32 bits just share an index.
    runs["key"] >>= 32
    window_counts = runs["windows"].astype(np.int64)
    weights = np.where(
        runs["hot"], window_counts * window_size, window_counts + window_size
    )
    return _pack_messages(runs, senders[shared_indices], weights=weights)


def _emit_segments(
    block: _TextBlock, messages: pa.Table, window_size: int, n_shards: int
) -> pa.Table:
    runs, _ = _unpack_messages(messages, _RUN_DTYPE)
    outgoing = []
    for segments, texts in _iter_segments(block, runs, window_size):
        segments["doc"] = block.ranks[block.row_at(segments["start"])]
        # Segments without text are only passed through, so they can go to any shard.
        keys = (
            np.full(len(segments), block.number) if texts is None else segments["key"]
        )
        outgoing.append(_pack_messages(segments, keys % n_shards, block.number, texts))
    return pa.concat_tables(outgoing)


def _iter_segments(
    block: _TextBlock, runs: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, pa.Array | None]]:
    def build_segments(
        starts: np.ndarray, window_counts: np.ndarray | int, key: np.ndarray | int = 0
    ):
        return _build_records(
            _SEGMENT_DTYPE, start=starts, like=starts, windows=window_counts, key=key
        )

    def split_duplicates(
        segments: np.ndarray,
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        encoded = block.bytes_of(segments, window_size).dictionary_encode()
        text_ids = encoded.indices.to_numpy()
        _, first_indices = np.unique(text_ids, return_index=True)
        segments["like"] = segments["start"][first_indices][text_ids]
        return (
            segments[first_indices],
            encoded.dictionary,
            segments[segments["like"] != segments["start"]],
        )

    cold, hot = runs[~runs["hot"]], runs[runs["hot"]]
    yield build_segments(cold["start"], cold["windows"], cold["key"]), block.bytes_of(
        cold, window_size
    )
    hot = hot[np.argsort(hot["start"])]
    hot, _, duplicates = split_duplicates(build_segments(hot["start"], hot["windows"]))
    yield duplicates, None
    for low, high in arrays.iter_batch_ranges(hot["windows"], _WINDOWS_AT_ONCE):
        starts = arrays.concat_ranges(hot["start"][low:high], hot["windows"][low:high])
        windows, texts, duplicates = split_duplicates(build_segments(starts, 1))
        sizes = np.full(len(windows), window_size)
        windows["key"] = arrays.hash_spans(block.text, windows["start"], sizes)
        yield windows, texts
        yield duplicates, None


def _match_segments(messages: pa.Table, window_size: int) -> pa.Table:
    segments, senders = _unpack_messages(messages, _SEGMENT_DTYPE)
    is_duplicate = segments["like"] != segments["start"]
    duplicates = _build_records(
        _MATCH_DTYPE,
        **{name: segments[name][is_duplicate] for name in _MATCH_DTYPE.names}
    )
    duplicate_senders, segments, senders = (
        senders[is_duplicate],
        segments[~is_duplicate],
        senders[~is_duplicate],
    )
    text = np.frombuffer(b"".join(_decompress_column(messages["text"])), np.uint8)
    sizes = segments["windows"].astype(np.int64) + window_size - 1
    texts = arrays.to_binary_array(text, arrays.sizes_to_offsets(sizes))

    order = np.argsort(segments["key"])
    _, counts = arrays.find_runs(segments["key"][order])
    order = order[np.repeat(counts > 1, counts)]
    segments, senders = segments.take(order), senders[order]
    segment_ids = arrays.segment_ids(segments["windows"])
    is_repeated = (
        _find_first_documents(segments, texts.take(order), window_size)
        < segments["doc"][segment_ids]
    )

    run_starts, window_counts = arrays.find_runs(segment_ids, is_repeated)
    run_starts, window_counts = (
        run_starts[is_repeated[run_starts]],
        window_counts[is_repeated[run_starts]],
    )
    starts = arrays.concat_ranges(segments["start"], segments["windows"])[run_starts]
    matches = _build_records(
        _MATCH_DTYPE, start=starts, like=starts, windows=window_counts
    )
    receivers = np.concatenate([senders[segment_ids[run_starts]], duplicate_senders])
    return _pack_messages(np.concatenate([matches, duplicates]), receivers)


def _find_first_documents(
    segments: np.ndarray, texts: pa.Array, window_size: int
) -> np.ndarray:
    """Return the rank of the first document containing each window. `segments` are sorted by key.

    Identical texts are indexed once. Different keys never share a window, so each index covers only
    a few keys and fits in the CPU cache.
    """
    max_rank = np.iinfo(np.int64).max
    encoded = texts.dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    text, offsets = arrays.flatten_bytes(encoded.dictionary)
    window_counts = np.diff(offsets) - window_size + 1
    keys = np.zeros(len(window_counts), np.uint64)
    doc_ranks = np.full(len(window_counts), max_rank)
    keys[text_ids] = segments["key"]
    np.minimum.at(doc_ranks, text_ids, segments["doc"].copy())

    first_docs = np.repeat(doc_ranks, window_counts)
    window_offsets = arrays.sizes_to_offsets(window_counts)
    bounds = np.append(arrays.find_runs(keys)[0], len(keys))
    for start_key, end_key in arrays.iter_batch_ranges(
        np.diff(offsets[bounds]), _INDEX_BYTES
    ):
        low, high = bounds[start_key], bounds[end_key]
        classes = compute_substring_classes(
            text[offsets[low] : offsets[high]], window_size
        )
        min_ranks = np.full(len(classes), max_rank)
        classes = classes[
            arrays.concat_ranges(
                offsets[low:high] - offsets[low], window_counts[low:high]
            )
        ]
        batch = slice(window_offsets[low], window_offsets[high])
        np.minimum.at(min_ranks, classes, first_docs[batch])
        first_docs[batch] = min_ranks[classes]
    return first_docs[
        arrays.concat_ranges(window_offsets[text_ids], window_counts[text_ids])
    ]


def _remove_repeated_spans(
    block: _TextBlock, messages: pa.Table, window_size: int
) -> pa.Table:
    is_repeated = _repeated_window_mask(
        block, _unpack_messages(messages, _MATCH_DTYPE)[0]
    )
    transitions = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    coverage = np.zeros(len(block.text) + 1, np.int32)
    coverage[transitions[::2]] += 1
    coverage[transitions[1::2] + window_size - 1] -= 1
    is_removed = np.cumsum(coverage, out=coverage)[:-1] > 0

    bounds = np.union1d(arrays.find_runs(is_removed)[0], block.offsets)
    is_span = is_removed[bounds[:-1]]
    starts = bounds[:-1][is_span]
    lengths = np.diff(bounds)[is_span]
    row_indices = block.row_at(starts)
    spans = arrays.to_struct_array(
        start=starts - block.offsets[row_indices], length=lengths
    )
    removed_before = arrays.sizes_to_offsets(lengths)[
        np.searchsorted(starts, block.offsets)
    ]
    kept_bytes = arrays.to_binary_array(
        block.text[~is_removed], block.offsets - removed_before
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_bytes": np.diff(block.offsets),
            "spans": arrays.to_list_array(spans, row_indices, len(block.ranks)),
            "kept": kept_bytes.cast(pa.binary()),
        }
    )


def _repeated_window_mask(block: _TextBlock, matches: np.ndarray) -> np.ndarray:
    """Return a mask of the block positions whose window also occurs in an earlier document."""
    doc_ranks, original_ranks = (
        block.ranks[block.row_at(matches[field])] for field in ("start", "like")
    )
    is_unresolved = (matches["like"] != matches["start"]) & (
        doc_ranks == original_ranks
    )
    confirmed = matches[~is_unresolved]
    duplicates = matches[is_unresolved]
    deltas = np.zeros(len(block.text) + 1, np.int8)
    deltas[confirmed["start"]] += 1
    deltas[confirmed["start"] + confirmed["windows"]] -= 1
    is_repeated = np.cumsum(deltas, out=deltas)[:-1] > 0
    # A duplicate within the same document inherits its original's result. This takes two passes
    # because the original's windows may themselves be duplicates.
    copies, originals = (
        arrays.concat_ranges(duplicates[field], duplicates["windows"])
        for field in ("start", "like")
    )
    for _ in range(2):
        is_repeated[copies] = is_repeated[originals]
    return is_repeated


def _build_records(
    dtype: np.dtype, start: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    records = np.zeros(len(start), dtype)
    for name, values in {"start": start, **fields}.items():
        records[name] = values
    return records


def _pack_messages(
    records: np.ndarray,
    receivers: np.ndarray,
    sender: int = 0,
    texts: pa.Array | None = None,
    weights: np.ndarray | None = None,
) -> pa.Table:
    """Build one row per receiver with its compressed records, their texts and their total weight."""
    order = np.argsort(receivers.astype(np.int64) << 32 | records["start"])
    group_starts, counts = arrays.find_runs(receivers[order])
    spans = list(zip(group_starts.tolist(), (group_starts + counts).tolist()))
    compress = zstandard.ZstdCompressor(level=1).compress
    # Transpose the records into byte planes, which compress much better than a row-major layout.
    planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    compressed_texts = [None] * len(spans)
    if texts is not None:
        text, offsets = arrays.flatten_bytes(texts.take(order))
        compressed_texts = [
            compress(text[offsets[low] : offsets[high]]) for low, high in spans
        ]
    return pa.table(
        {
            "receiver": receivers[order[group_starts]].astype(np.int64),
            "sender": np.full(len(spans), sender),
            "records": pa.array(
                [compress(planes[:, a:b].tobytes()) for a, b in spans], pa.binary()
            ),
            "text": pa.array(compressed_texts, pa.binary()),
            "weight": (
                counts
                if weights is None
                else np.add.reduceat(weights[order], group_starts)
            ),
        }
    )


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `messages` and return the records and the sender of each."""
    planes = [
        np.frombuffer(content, np.uint8).reshape(dtype.itemsize, -1)
        for content in _decompress_column(messages["records"])
    ]
    if not planes:
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    senders = np.repeat(
        messages["sender"].to_numpy(), [plane.shape[1] for plane in planes]
    )
    return np.concatenate(planes, axis=1).T.ravel().view(dtype), senders


def _decompress_column(column: pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, column.drop_null().to_pylist())
