"""Test each step of line similarity search against a reference implementation on synthetic text."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    find_connected_components,
    apply_random_edits,
    generate_text,
    table,
)
from tests.llm.test_lines import brute_force_line_dedup, normal, mutate_words
from tillhouse.llm import arrays, documents, gram_samples, line_lookup, small_buckets
from tillhouse.llm.edit_distance import PairScreen, are_similar
from tillhouse.llm.hamming import find_block_edges
from tillhouse.llm.lines import fingerprint_lines, remove_duplicate_lines


def hash_text_ngrams(text, ngram_size):
    return arrays.hash_ngrams(np.array([*map(ord, text)]), ngram_size)


def reference_simhash(normalized):
    counts = Counter(
        (hash_text_ngrams(f"\0\0\0\0{normalized}\0\0\0\0", 5) >> 28).tolist()
    )
    features = [
        (ngram << 28) + occurrence
        for ngram, count in counts.items()
        for occurrence in range(count)
    ]
    return arrays.compute_simhashes(
        arrays.mix(np.array(features, np.uint64)), np.array([len(features)])
    )[0]


def reference_minhashes(normalized):
    ngram_sizes = [
        size
        for size, max_len in gram_samples.MAX_LINE_LENGTH_BY_NGRAM.items()
        if len(normalized) <= max_len
    ]
    cyclic_hashes = [
        hash_text_ngrams(normalized + normalized[:12] * 6, size)[: len(normalized)]
        for size in ngram_sizes
    ]
    permuted_hashes = [
        hashes.astype(np.uint32) * seed
        for hashes in cyclic_hashes
        for seed in gram_samples._SEEDS
    ]
    return np.min(permuted_hashes, axis=1).astype("<u2").tobytes()


def test_batched_fingerprints_match_per_line_reference():
    rng = random.Random(0)
    texts = [
        "\n".join(generate_text(rng, 15)[:length] for length in range(70)),
        "",
        "--\n",
        "İx 漢字\r\n\nb",
    ]
    texts += ["a" * 70_000, generate_text(rng, 6000), "ab " * 300]
    for text, actual in zip(
        texts, fingerprint_lines(pa.array(texts)).tolist(), strict=True
    ):
        normalized_lines = [
            (i, f"{line} ")
            for i, line in enumerate(map(normal, text.split("\n")))
            if line
        ]
        expected = [
            (i, reference_simhash(line), reference_minhashes(line))
            for i, line in normalized_lines
        ]
        assert [
            (entry["line"], entry["fingerprint"], entry["samples"]) for entry in actual
        ] == expected


@pytest.mark.parametrize("letters", [3, 200, 20_000])
@pytest.mark.parametrize("min_similarity", [0.4, 0.8, 1.0])
def test_pair_screen_matches_exact_similarity_across_alphabet_sizes(
    letters, min_similarity
):
    rng, alphabet, texts = (
        random.Random(1),
        [chr(0x4E00 + i) for i in range(letters)],
        [],
    )
    for _ in range(300):
        a = b = "".join(rng.choices(alphabet, k=rng.randrange(700)))
        for _ in range(rng.randrange(2 + int(len(a) * (1 - min_similarity) / 6))):
            pos = rng.randrange(len(b) + 1)
            max_edit_len = rng.choice([3, 3, 3, 70])
            inserted = "".join(rng.choices(alphabet, k=rng.randrange(max_edit_len)))
            b = b[:pos] + inserted + b[pos + rng.randrange(max_edit_len) :]
        texts += [a, b]
    pairs = np.arange(len(texts)).reshape(-1, 2)
    similar, undecided = PairScreen(texts, min_similarity).verdicts(*pairs.T)
    expected = np.array(
        [are_similar(texts[a], texts[b], min_similarity) for a, b in pairs]
    )
    assert (similar == expected)[~undecided].all() and undecided.sum() < 16


@pytest.mark.parametrize("limit", [150, 10_000])
def test_blocking_finds_all_near_duplicate_pairs_despite_shard_overflow(spark, limit):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(53) << 11 for _ in range(200)]
    fingerprints += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 5))
        for value in fingerprints[:90]
    ]
    signed = (
        np.array(fingerprints + fingerprints[-3:] * 4, np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_block_edges(fingerprints_df, 5, limit).collect()
    ]
    close_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 5
    ]
    expected = close_pairs + [(value, value) for value in fingerprints[-3:]]
    assert {*map(frozenset, edges)} == {*map(frozenset, expected)}


@pytest.mark.parametrize("words", [1, 1000])
def test_lookup_returns_exactly_requested_lines_at_any_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(line_lookup, "MOST_WORDS", words)
    rows = [
        (doc_id, f"{doc_id} 0\n{doc_id} 1\n{doc_id} 2") for doc_id in range(-50, 50)
    ]
    docs = table(spark, rows * 2)
    line_col = F.pmod("doc_id", F.lit(3)).cast("int").alias("line")
    actual_df = line_lookup.with_line_texts(
        docs.select(*documents.doc_key_columns(), line_col).distinct(), docs
    )
    expected = [(doc_id, f"{doc_id} {doc_id % 3}") for doc_id, _ in rows]
    assert to_multiset(actual_df.select("doc_rank", "text").collect()) == to_multiset(
        expected
    )


def test_candidate_pair_in_multiple_buckets_is_compared_once(monkeypatch):
    rng = random.Random(3)
    comparison_counts = Counter()
    edges = []
    passage = generate_text(rng, 20)
    texts = [f"{generate_text(rng, rng.randrange(5, 13))} {passage}" for _ in range(60)]
    buckets = [sorted(rng.sample(range(60), 12)) for _ in range(40)]

    class CountingPairScreen(PairScreen):
        def __init__(self, forms, min_similarity):
            super().__init__(forms, min_similarity)
            self.forms = np.array(forms)

        def verdicts(self, a, b):
            comparison_counts.update(zip(self.forms[a], self.forms[b]))
            return super().verdicts(a, b)

    monkeypatch.setattr(small_buckets, "PairScreen", CountingPairScreen)
    monkeypatch.setattr(small_buckets, "_MEETINGS_AT_ONCE", 200)
    bucket_batch = pa.record_batch(
        {"bucket": pa.nulls(40, pa.int64()), "nodes": buckets}
    )
    packed_memberships = pa.Table.from_batches(
        small_buckets._pack_membership_batches(1, [bucket_batch])
    )
    memberships = small_buckets._build_membership_table(packed_memberships)
    nodes = memberships["node"].to_numpy()
    for bundle in range(3):
        columns = {
            "text": pa.array(texts).take(nodes),
            "seats": memberships["seats"].chunk(0),
        }
        line_batch = pa.record_batch(columns | {"bundle": [bundle] * len(nodes)})
        cluster_labels = small_buckets._cluster_bundle(
            line_batch, 3, lambda _, a, b: a != b, 0.8
        )
        edges += zip(nodes.tolist(), nodes[cluster_labels].tolist())
    candidate_pairs = {pair for bucket in buckets for pair in combinations(bucket, 2)}
    similar_pairs = [
        (a, b) for a, b in candidate_pairs if are_similar(texts[a], texts[b], 0.8)
    ]
    assert similar_pairs and find_connected_components(
        range(60), edges
    ) == find_connected_components(range(60), similar_pairs)
    assert max(comparison_counts.values()) == 1


def test_lines_in_small_buckets_are_materialized_once(spark, monkeypatch):
    rng = random.Random(4)
    text_row_counts = []
    materialize = documents.materialize
    lines = [generate_text(rng, 40) for _ in range(30)]
    lines += [mutate_words(rng, line, 2) for line in lines * 3]

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "text" in df.columns:
            text_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(documents, "materialize", materialize_spy)
    rows = [*enumerate(lines * 2), *enumerate(lines), *[(None, "--\n")] * 120]
    actual = remove_duplicate_lines(table(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows, 0.8))
    assert sum(text_row_counts) == len(lines)
