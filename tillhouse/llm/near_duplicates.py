"""Near-duplicate document detection using SimHash and deletion-variant signatures."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    apply_text_udf,
    stored,
    wrap_rows,
)
from tillhouse.llm.hamming import find_spanning_edges, wildcard_masks
from tillhouse.llm.linking import find_components
from tillhouse.llm.words import byte_folding, split_words
from tillhouse.operators.skew import salted_group_join

HASH_SEED = 42

_NORMALIZATION_TABLE = byte_folding(b" \t\n\v\f\r")
_SHINGLES_PER_BATCH = 1 << 16


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and smallest id in its group, `component_id`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it is
    set in over half of the shingles' XXH64 hashes; a text with fewer than `shingle_words` words is
    a single shingle. Fingerprints within Hamming distance `max_distance` share an edge, and each
    connected component is a group. Fingerprints are deduplicated before the search, so exact
    duplicates add no candidate pairs.

    Null, empty or blank text has fingerprint zero and is matched like any other. Duplicate rows
    each produce an output row. `component_id` is null only if no member has an id. Other columns
    are ignored, and empty input returns an empty result.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `find_near_duplicate_groups`.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    is_representative = F.struct(*DOC_KEY, "doc_id") == F.col("first")
    representative_keys = stored(grouped.filter(is_representative).select(DOC_KEY))
    representatives = wrap_rows(docs).join(representative_keys, DOC_KEY, "left_semi")
    return representatives.dropDuplicates(DOC_KEY).select("row.*")


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words = split_words(*arrays.flatten_bytes(texts), _NORMALIZATION_TABLE)
    sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(sizes > 0, words.counts - sizes + 1, 0)
    starts = arrays.concat_ranges(words.firsts[:-1], n_shingles)
    sizes = np.repeat(sizes, n_shingles)
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = words.phrases(starts[batch], sizes[batch])
        batch_hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hashes[batch] = np.fromiter(batch_hashes, np.uint64, len(shingles))
    return pa.array(arrays.compute_simhashes(hashes, n_shingles))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash = apply_text_udf(
        docs.sparkSession,
        lambda texts: compute_fingerprints(texts, shingle_words),
        "long",
    )
    hashed_docs = stored(
        docs.select("doc_id", *doc_key_columns(), simhash.alias("fingerprint"))
    )
    member_count = F.count("*").alias("members")
    representative = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    fingerprints = stored(
        hashed_docs.groupBy("fingerprint").agg(representative, member_count)
    )

    edges = find_spanning_edges(
        fingerprints, wildcard_masks(max_distance), max_distance
    )
    components = find_components(edges).withColumnRenamed("node", "fingerprint")
    members = stored(components.join(fingerprints.drop("members"), "fingerprint"))
    groups = stored(
        members.groupBy("component").agg(F.min("first").alias("reached"), member_count)
    )
    resolved = salted_group_join(
        members, groups, ["component"], spread_by=["fingerprint"]
    )
    fingerprints = stored(
        fingerprints.join(
            resolved.select("fingerprint", "reached"), "fingerprint", "left"
        ).select(
            "fingerprint", "members", F.coalesce("reached", "first").alias("first")
        )
    )
    return salted_group_join(
        hashed_docs, fingerprints, ["fingerprint"], spread_by=DOC_KEY
    )
