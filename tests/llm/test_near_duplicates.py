"""Test fingerprint search and SimHash grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    find_connected_components,
    apply_random_edits,
    generate_text,
    doc_sort_key,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.hamming import (
    BUCKET_LIMIT,
    block_masks,
    find_spanning_edges,
    wildcard_masks,
)
from tillhouse.llm.linking import find_components
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def find_close_pairs(values, max_distance):
    bits = np.array(values, np.int64).view(np.uint64)
    is_close = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return [(values[a], values[b]) for a, b in zip(*np.nonzero(np.triu(is_close, 1)))]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    value = sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )
    return value - (value >> 63 << 64)


def brute_force_groups(rows):
    simhashes = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        simhashes, find_close_pairs(sorted(set(simhashes)), 2)
    )
    min_doc_ids = {}
    for (doc_id, _), simhash in sorted(
        zip(rows, simhashes), key=lambda pair: doc_sort_key(pair[0][0])
    ):
        min_doc_ids.setdefault(components[simhash], doc_id)
    return [
        (row[0], simhash, min_doc_ids[components[simhash]])
        for row, simhash in zip(rows, simhashes)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    article = generate_text(rng, 500)
    duplicate = generate_text(rng, 40)
    texts = [apply_random_edits(rng, article, 1 + i % 4) for i in range(200)] + [
        duplicate
    ] * 600
    texts += [
        duplicate.upper().replace(" ", "\t \n"),
        "two words",
        "TWO words",
        generate_text(rng, 80_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("masks", [block_masks, wildcard_masks])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_distance(masks, distance):
    bitmasks = masks(distance)
    for bits in combinations([1 << bit for bit in range(64)], distance):
        assert not all(mask & sum(bits) for mask in bitmasks)


@pytest.mark.parametrize(
    "masks, distance, limit",
    [
        (wildcard_masks, 2, BUCKET_LIMIT),
        (block_masks, 2, 200),
        (block_masks, 5, BUCKET_LIMIT),
    ],
)
def test_spanning_edges_preserve_connected_components(
    shuffling_spark, masks, distance, limit
):
    rng = random.Random(distance)
    centre = rng.getrandbits(63)
    noise_bits = [1 << bit for bit in rng.sample(range(63), 18)]
    values = {
        -centre ^ sum(rng.sample(noise_bits, rng.randrange(9))) for _ in range(1000)
    }
    unrelated = [rng.getrandbits(31) for _ in range(900)]
    values = sorted(
        {*values, *unrelated, *(value ^ 0b1001 for value in unrelated[:200])}
    )
    fingerprints_df = table(
        shuffling_spark, [(value,) for value in values], "fingerprint"
    )
    edges = find_spanning_edges(
        fingerprints_df, masks(distance), distance, limit
    ).collect()
    pairs = find_close_pairs(values, distance)
    assert set(map(tuple, edges)) <= set(pairs)
    assert find_connected_components(values, edges) == find_connected_components(
        values, pairs
    )
    assert len(edges) < 4 * len(values)


def test_finds_chain_and_star_components_across_batches(spark):
    chain = random.Random(3).sample(range(400), 400)
    leaves = range(1000, 1300)
    edges = [*pairwise(chain), *((999, leaf) for leaf in leaves), (-1, -2)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = find_components(edges_df, batch_links=50).collect()
    nodes = [*chain, *leaves, 999, -1, -2]
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )
    assert len(actual) == len(nodes) and len({row.component for row in actual}) == 3


def test_groups_match_brute_force(shuffling_spark, rows):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(table(shuffling_spark, rows))
    )
    assert to_multiset(groups_df.collect()) == to_multiset(brute_force_groups(rows))


def test_keeps_one_complete_row_per_group(spark, rows):
    actual = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    grouped = brute_force_groups(rows)
    expected = {
        (doc_id, simhash)
        for doc_id, simhash, min_doc_id in grouped
        if doc_id == min_doc_id
    }
    assert to_multiset(
        (row.doc_id, reference_simhash(row.text)) for row in actual
    ) == to_multiset(expected)
    assert {row[2:] for row in actual} == {("mine",) * len(CONFLICTING_COLUMNS)}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
