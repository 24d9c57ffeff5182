"""Remove exact and near-duplicate lines across a corpus.

Lines are normalized before comparison: lower-cased words of letters, marks and digits, joined by
spaces. Equal lines count as one, identified by the location of their first occurrence. Two distinct
lines share an edge if they are a candidate pair and their edit similarity is high.

Candidates come from two kinds of *bucket*: those connected by the pigeonhole blocks of a SimHash,
and those from `gram_samples`, which have much higher recall. Several independently seeded SimHashes
then separate near duplicates from lines that only share a phrase. The most likely pairs are
verified first, and the rest only if still unconnected, so a large cluster of near duplicates costs
a few comparisons per member. A bucket's pairs are enumerated only within tasks, by `small_buckets`
and `crowds`.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.crowds import LINE_WEIGHT, find_hot_bucket_edges, assign_blocks
from tillhouse.llm.documents import (
    DOC_KEY,
    configured,
    doc_key_columns,
    let,
    ship_library,
    stored,
    materialize_and_clean_up,
    text_or_empty,
    wrap_rows,
)
from tillhouse.llm.edit_distance import are_similar
from tillhouse.llm.gram_samples import compute_minhashes, find_shared_buckets
from tillhouse.llm.hamming import find_block_edges
from tillhouse.llm.line_grams import (
    GRAM,
    LONG_GRAM,
    hash_slot_ngrams,
    pack_into_slots,
    normalize_lines,
    compute_slot_simhashes,
)
from tillhouse.llm.line_lookup import LINE_LOCATION_KEY, with_line_texts
from tillhouse.llm.linking import find_components
from tillhouse.llm.small_buckets import (
    BUCKETS_SCHEMA,
    is_small_bucket,
    find_small_bucket_edges,
    list_buckets,
    group_memberships_by_node,
)
from tillhouse.operators.skew import salted_group_join

_LINE_KEY = ["digest", "fingerprint"]
_OCCURRENCE_SCHEMA = (
    "doc_rank long, text_hash long, line int, fingerprint long, digest long, size int,"
    " samples binary, is_copy boolean"
)
_SIMHASH_COLUMNS = [f"simhash_{seed}" for seed in range(8)]
_SKETCH_COLUMNS = ["node", "size", *_SIMHASH_COLUMNS]
# Lines up to this length have too few n-grams for SimHashes to rule out a pair.
_SHORT_LINE_LENGTH = 56
_SLICE_BYTES = 1 << 19
_SEARCH_SETTINGS = {
    # Intermediate results are mostly hashes, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary": "false",
    # Small batches allow memory reuse in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2000000",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def remove_duplicate_lines(
    docs: DataFrame,
    max_distance: int = 5,
    min_similarity: float = 0.8,
    report_as: str = "removed_lines",
) -> DataFrame:
    """Keep the first occurrence, by id and line number, of each connected group of similar lines.

    Returns `docs` with the other occurrences removed from `text`, and their zero-based line numbers
    in the `report_as` column. Lines are linked if 1 - edit distance / longer length is at least
    `min_similarity`. This is always checked if their 64-bit SimHashes of character 5-grams differ
    in at most `max_distance` bits. Other pairs are found by n-gram sampling, with near-perfect
    recall for word-level edits and lower recall for single-character edits every few words.
    Dissimilar lines that share a long passage are compared pairwise, which costs time but no space.

    Lines are split on "\\n". Lines without a letter or digit are always kept, as are null and empty
    texts; a text that loses all its lines becomes empty. Rows with the same id and text count as
    one and get the same result. Null ids sort last. Other columns are unchanged, and empty input
    gives empty output.
    """
    find_removals = partial(_find_lines_to_remove, docs, max_distance, min_similarity)
    with configured(docs.sparkSession, _SEARCH_SETTINGS):
        removals = materialize_and_clean_up(docs.sparkSession, find_removals)
    text = F.col("row.text")
    line_numbers = F.col("removed")
    text = F.when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField(report_as, F.coalesce(line_numbers, F.array()))
    )
    # Build the hash table on the narrow side to avoid sorting the texts.
    joined = wrap_rows(docs).join(removals.hint("shuffle_hash"), DOC_KEY, "left")
    return joined.select(row.alias("row")).select("row.*")


def fingerprint_lines(texts: pa.Array) -> pa.Array:
    """Return, per text, the number, SimHash, digest, size and MinHashes of each line with a word."""
    symbols, offsets, line_counts = normalize_lines(texts)
    sizes = np.diff(offsets)
    nonempty = np.flatnonzero(sizes)
    buffer = symbols.data
    spans = zip(offsets[nonempty].tolist(), offsets[nonempty + 1].tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(buffer[a:b]) for a, b in spans], np.uint64
    )
    slots = pack_into_slots(symbols, sizes[nonempty])
    ngrams, long_ngrams = hash_slot_ngrams(
        slots, {GRAM: np.uint64, LONG_GRAM: np.uint32}
    )
    fingerprints = arrays.to_struct_array(
        line=arrays.concat_ranges(0, line_counts)[nonempty].astype(np.int32),
        fingerprint=compute_slot_simhashes(slots, ngrams, seeds=1)[0],
        digest=digests.view(np.int64),
        size=(slots.sizes - 1).astype(np.int32),
        samples=compute_minhashes(slots, long_ngrams),
    )
    return arrays.to_list_array(
        fingerprints, arrays.segment_ids(line_counts)[nonempty], len(texts)
    )


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's line occurrences, setting `is_copy` on duplicates within the batch."""
    arrays.enable_memory_reuse()
    for docs in batches:
        slices = arrays.slice_by_bytes(docs["text"], _SLICE_BYTES)
        fingerprints = pa.concat_arrays([fingerprint_lines(texts) for texts in slices])
        doc_indices, lines = (
            arrays.segment_ids(fingerprints.value_lengths().to_numpy()),
            fingerprints.flatten(),
        )
        columns = {name: docs[name].take(doc_indices) for name in DOC_KEY}
        columns |= dict(zip(lines.type.names, lines.flatten()))
        keys = [columns[name].to_numpy() for name in (*_LINE_KEY, *LINE_LOCATION_KEY)]
        _, inverse, counts = np.unique(keys[0], return_inverse=True, return_counts=True)
        order = np.flatnonzero(counts[inverse] > 1)
        order = order[np.lexsort([key[order] for key in reversed(keys)])]
        is_copy, is_duplicate_location = np.zeros((2, len(lines)), bool)
        for flags, dedup_keys in (is_copy, keys[: len(_LINE_KEY)]), (
            is_duplicate_location,
            keys,
        ):
            flags[
                np.delete(
                    order, arrays.find_runs(*(key[order] for key in dedup_keys))[0]
                )
            ] = True
        yield pa.record_batch(columns | {"is_copy": is_copy}).filter(
            pa.array(~is_duplicate_location)
        )
    arrays.release_memory()
    arrays.settle_worker()


def _find_lines_to_remove(
    docs: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return the `DOC_KEY` of each document with lines to remove, and their numbers as `removed`."""
    ship_library(docs.sparkSession)
    # Salt known duplicates to avoid skew: a frequent line sends only one row per batch to its task.
    occurrence_window = Window.partitionBy(*_LINE_KEY, "apart").orderBy(
        *LINE_LOCATION_KEY
    )
    occurrences = stored(
        docs.select(*doc_key_columns(), text_or_empty().alias("text"))
        .mapInArrow(_extract_occurrences, _OCCURRENCE_SCHEMA)
        .withColumn("apart", F.when(F.col("is_copy"), F.xxhash64(*LINE_LOCATION_KEY)))
        .withColumns(
            {
                "is_copy": F.col("is_copy")
                | (F.dense_rank().over(occurrence_window) > 1),
                "number": F.row_number().over(occurrence_window),
            }
        )
        .filter("is_copy OR number = 1")
        .drop("apart", "number", "digest")
        .withColumn("node", F.monotonically_increasing_id())
    )
    near_duplicates = _find_near_duplicate_lines(
        docs, occurrences.filter("NOT is_copy"), max_distance, min_similarity
    )
    return (
        near_duplicates.union(occurrences.filter("is_copy").select(LINE_LOCATION_KEY))
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )


def _find_near_duplicate_lines(
    docs: DataFrame, lines: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return the `LINE_LOCATION_KEY` of the distinct `lines` that are connected to an earlier one."""
    simhash_buckets = materialize_and_clean_up(
        docs.sparkSession, partial(_build_simhash_buckets, lines, max_distance)
    )
    minhash_buckets = find_shared_buckets(
        lines, "node", partial(list_buckets, min_similarity), BUCKETS_SCHEMA
    )
    buckets = simhash_buckets.union(minhash_buckets)
    # Most lines have no candidate match and are excluded from the remaining steps.
    memberships = group_memberships_by_node(buckets).hint("shuffle_hash")
    texts = _load_line_texts(
        docs, lines.select("node", *LINE_LOCATION_KEY).join(memberships, "node")
    )
    pair_filter = partial(_candidate_pair_mask, max_distance, min_similarity)
    total_chars = lines.agg(F.sum("size")).first()[0] or 0
    edges = find_small_bucket_edges(
        texts.drop("place"), pair_filter, min_similarity, room=total_chars
    )
    hot_buckets = buckets.filter("bucket IS NOT NULL").select(
        "bucket", F.explode("nodes").alias("node")
    )
    if not (hot_buckets := stored(hot_buckets)).isEmpty():
        edges = _add_hot_bucket_edges(
            edges, hot_buckets, texts, max_distance, min_similarity
        )
    components = stored(
        find_components(edges).join(texts.select("node", "place"), "node")
    )
    canonical_nodes = components.groupBy("component").agg(
        F.min_by("node", "place").alias("node")
    )
    return components.join(canonical_nodes, "node", "left_anti").select("place.*")


def _add_hot_bucket_edges(
    edges: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    max_distance: int,
    min_similarity: float,
) -> DataFrame:
    """Return edges (a, b) with the connectivity of `edges` plus the similar pairs in hot `buckets`."""
    texts = _join_line_texts(
        buckets.select("node").distinct(), texts.select("text", *_SKETCH_COLUMNS)
    )
    sketches = texts.select(_SKETCH_COLUMNS)
    is_candidate = _is_candidate_pair(max_distance, min_similarity)

    def verify_candidates() -> DataFrame:
        pairs = stored(_generate_candidate_pairs(buckets, sketches, is_candidate))
        return _verify_pairs(pairs, texts, min_similarity)

    verified_edges = (
        materialize_and_clean_up(edges.sparkSession, verify_candidates)
        .filter("similar")
        .select("a", "b")
    )
    components = stored(find_components(edges.union(verified_edges)))
    edges = components.toDF("a", "b")
    unresolved_buckets = _find_multi_group_buckets(components, buckets, sketches)
    if unresolved_buckets.isEmpty():
        return edges
    block_assignments = _join_line_texts(assign_blocks(unresolved_buckets), texts)
    pair_filter = partial(_candidate_pair_mask, max_distance, min_similarity)
    return edges.union(
        find_hot_bucket_edges(
            block_assignments, _as_strings, pair_filter, min_similarity
        )
    )


def _build_simhash_buckets(lines: DataFrame, max_distance: int) -> DataFrame:
    """Bucket the lines connected by equal or close fingerprints, returning `BUCKETS_SCHEMA` rows."""
    components = find_components(stored(find_block_edges(lines, max_distance))).toDF(
        "fingerprint", "bucket"
    )
    memberships = lines.join(components.hint("shuffle_hash"), "fingerprint")
    memberships = stored(memberships.select("bucket", "node", "size"))
    weight = F.sum(F.col("size") + LINE_WEIGHT)
    member_count = F.count("*")
    is_small = is_small_bucket(member_count, weight).alias("small")
    bucket_stats = stored(
        memberships.groupBy("bucket").agg(member_count.alias("members"), is_small)
    )
    return (
        salted_group_join(memberships, bucket_stats, ["bucket"], spread_by=["node"])
        .groupBy("bucket", "small", F.when(~F.col("small"), F.col("node")))
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "node")))["node"].alias(
                "nodes"
            )
        )
        .select(F.when(~F.col("small"), F.col("bucket")).alias("bucket"), "nodes")
    )


def _compute_sketches(lines: pa.Array) -> pa.Array:
    """Return the normalized text, size and SimHashes of each line."""
    symbols, offsets, _ = normalize_lines(lines)
    slots = pack_into_slots(symbols, np.diff(offsets))
    hashes = compute_slot_simhashes(
        slots, *hash_slot_ngrams(slots, {GRAM: np.uint64}), len(_SIMHASH_COLUMNS)
    )
    decoded = str(symbols.data, "utf-32-le")
    bounds = offsets.tolist()
    normalized = pa.array(
        [decoded[a : b - 1] for a, b in zip(bounds, bounds[1:])], pa.string()
    )
    return arrays.to_struct_array(
        text=normalized, size=slots.sizes - 1, **dict(zip(_SIMHASH_COLUMNS, hashes))
    )


def _sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    arrays.enable_memory_reuse()
    for lines in batches:
        yield pa.concat_arrays(
            [
                _compute_sketches(chunk)
                for chunk in arrays.slice_by_bytes(lines, _SLICE_BYTES)
            ]
        )
    arrays.release_memory()


def _load_line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Materialize `lines` with their location (`place`), normalized `text` and `_SKETCH_COLUMNS`."""
    schema = ", ".join(
        ["text string", *(f"{name} long" for name in ("size", *_SIMHASH_COLUMNS))]
    )
    sketch = F.arrow_udf(_sketch_batches, schema)(text_or_empty())

    def fetch_lines() -> DataFrame:
        return (
            with_line_texts(stored(lines), docs)
            .withColumns({"place": F.struct(*LINE_LOCATION_KEY), "outline": sketch})
            .select("place", *lines.drop(*LINE_LOCATION_KEY).columns, "outline.*")
        )

    return materialize_and_clean_up(docs.sparkSession, fetch_lines)


def _join_line_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `nodes`, which has one row per `node`, to `texts` and materialize the result."""
    return stored(texts.join(stored(nodes).hint("shuffle_hash"), "node"))


def _hamming_distance(simhash_columns: list[str]) -> Column:
    return F.expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in simhash_columns)
    )


def _max_total_hamming_distance(min_similarity: float) -> float:
    """Return the Hamming distance allowed between similar lines, summed over all SimHashes."""
    # Word edits down to a similarity of 0.8 preserve about two thirds of the n-grams, so require
    # half. Each bit differs with probability acos(fraction of shared n-grams) / pi.
    return 64 * len(_SIMHASH_COLUMNS) * math.acos(min(0.5, min_similarity**3)) / math.pi


def _is_candidate_pair(max_distance: int, min_similarity: float) -> Column:
    """Return a predicate for whether sketches `a` and `b` qualify for the edit distance check."""
    shorter = F.least("a.size", "b.size")
    longer = F.greatest("a.size", "b.size")
    max_total = _max_total_hamming_distance(min_similarity)
    is_close = (_hamming_distance(_SIMHASH_COLUMNS[:1]) <= max_distance) | (
        _hamming_distance(_SIMHASH_COLUMNS) <= max_total
    )
    return (shorter >= min_similarity * longer - 1e-6) & (
        is_close | (shorter <= _SHORT_LINE_LENGTH)
    )


def _candidate_pair_mask(
    max_distance: int,
    min_similarity: float,
    outlines: pa.RecordBatch,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Evaluate `_is_candidate_pair` in NumPy for the sketches in `outlines` at indices `a` and `b`."""
    sizes, *simhashes = (
        outlines[name].to_numpy() for name in ("size", *_SIMHASH_COLUMNS)
    )
    shorter = np.minimum(sizes[a], sizes[b])
    longer = np.maximum(sizes[a], sizes[b])
    distances = [
        np.bitwise_count((simhash[a] ^ simhash[b]).view(np.uint64))
        for simhash in simhashes
    ]
    is_close = (distances[0] <= max_distance) | (
        np.sum(distances, 0, np.uint16) <= _max_total_hamming_distance(min_similarity)
    )
    return (shorter >= min_similarity * longer - 1e-6) & (
        is_close | (shorter <= _SHORT_LINE_LENGTH)
    )


def _generate_candidate_pairs(
    buckets: DataFrame, outlines: DataFrame, is_candidate: Column
) -> DataFrame:
    """Return at most one node pair (a, b) per line: the line and its most frequent bucket leader."""
    # Use the shortest line as the leader: it has the least content beyond what all members share.
    leader = F.min_by("node", "size").alias("leader")
    member_count = F.count("*").alias("members")
    leaders = stored(
        buckets.join(outlines, "node").groupBy("bucket").agg(leader, member_count)
    )
    return (
        salted_group_join(buckets, leaders, ["bucket"], spread_by=["node"])
        .filter("node != leader")
        .groupBy(F.col("node").alias("follower"), "leader")
        .count()
        .groupBy("follower")
        .agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
        .join(outlines.alias("a"), F.expr("follower = a.node"))
        .join(outlines.alias("b"), F.expr("leader = b.node") & is_candidate)
        .selectExpr("follower AS a", "leader AS b")
    )


def _find_multi_group_buckets(
    components: DataFrame, buckets: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple `components`, with per-bucket statistics."""
    weights = outlines.select("node", (F.col("size") + LINE_WEIGHT).alias("weight"))
    memberships = stored(
        buckets.join(_with_group(weights, components, "node", "group"), "node")
    )
    multi_group_stats = (
        memberships.groupBy("bucket", "group")
        .agg(F.count("*").alias("members"), F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("group", "weight").alias("largest"),
            (F.sum("weight") - F.max("weight")).alias("stray_weight"),
            F.sum("members").alias("members"),
            F.sum("weight").alias("weight"),
        )
        .filter("stray_weight > 0")
    )
    return stored(
        salted_group_join(
            memberships.drop("weight"), stored(multi_group_stats), ["bucket"], ["node"]
        )
    )


def _with_group(
    df: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn(name, F.coalesce("component", node)).drop("component")


def _as_strings(texts: pa.Array) -> list[str]:
    return texts.to_pylist()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        text_pairs = zip(_as_strings(left), _as_strings(right))
        return pa.array(
            [are_similar(a, b, min_similarity) for a, b in text_pairs], pa.bool_()
        )

    endpoints = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    node_degrees = endpoints.groupBy("node").agg(F.count("*").alias("members"))
    texts = _join_line_texts(node_degrees, texts.select("node", "text"))
    for side in "ab":
        side_texts = texts.withColumnsRenamed({"node": side, "text": f"text_{side}"})
        pairs = salted_group_join(pairs, side_texts, [side], spread_by=["a", "b"]).drop(
            "members"
        )
    is_similar = F.arrow_udf(check_similarity, "boolean")("text_a", "text_b")
    return pairs.select("a", "b", is_similar.alias("similar"))


def _remove_lines(text: Column, numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
