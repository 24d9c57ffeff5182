"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillhouse import scratch
from tillhouse.llm import crowds, documents, gram_samples
from tillhouse.llm.edit_distance import PairScreen, are_similar, levenshtein
from tillhouse.llm.lines import fingerprint_lines, remove_duplicate_lines


def reference_levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def normal(line):
    chars = (c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in line)
    return " ".join("".join(chars).split())


def compute_line_simhashes(lines):
    fingerprints = fingerprint_lines(pa.array(lines)).tolist()
    return [line["fingerprint"] % 2**64 for (line,) in fingerprints]


def brute_force_line_dedup(rows, min_similarity):
    dedup_keys = sorted(
        {normal(line) for _, text in rows for line in (text or "").split("\n")} - {""}
    )
    edges = [
        (a, b)
        for a, b in combinations(dedup_keys, 2)
        if are_similar(a, b, min_similarity)
    ]
    components = find_connected_components(dedup_keys, edges)
    seen = set()
    results = {}
    for doc_id, text in sorted(set(rows), key=lambda row: doc_sort_key(row[0])):
        lines, removed = (text or "").split("\n"), []
        for i, dedup_key in enumerate(map(normal, lines)):
            if dedup_key and components[dedup_key] in seen:
                removed.append(i)
            seen.add(components.get(dedup_key))
        remaining = [lines[i] for i in sorted({*range(len(lines))} - {*removed})]
        results[doc_id, text] = doc_id, text and "\n".join(remaining), removed
    return [results[row] for row in rows]


@settings(deadline=None, database=None)
@given(st.text("abé", max_size=70), st.text("abé", max_size=70))
def test_levenshtein_matches_reference(a, b):
    assert levenshtein(a, b) == reference_levenshtein(a, b)


def test_similarity_fast_path_agrees_with_exact_edit_distance():
    rng = random.Random(0)
    for _ in range(300):
        a = generate_text(rng, rng.randrange(1, 60))
        rotation = rng.choice([0, 0, rng.randrange(len(a))])
        b = apply_random_edits(
            rng,
            a[rotation:] + a[:rotation] + "tail" * rng.randrange(3),
            rng.randrange(40),
        )
        assert are_similar(a, b, 0.9) == (10 * levenshtein(a, b) <= max(len(a), len(b)))


def test_simhash_separates_near_duplicates_from_long_unrelated_lines():
    rng = random.Random(1)
    words = generate_text(rng, 60).split()
    a, b = (" ".join(rng.choices(words, k=150)) for _ in range(2))
    base_hash, *other_hashes = compute_line_simhashes(
        [a, f" {a.upper()}!", apply_random_edits(rng, a), b]
    )
    equivalent_diff, edited_diff, unrelated_diff = (
        base_hash ^ other for other in other_hashes
    )
    assert (
        equivalent_diff == 0
        and edited_diff.bit_count() <= 5 < unrelated_diff.bit_count()
    )


@pytest.mark.parametrize("min_similarity", [0.8, 0.995])
def test_keeps_first_line_per_connected_component(shuffling_spark, min_similarity):
    rng = random.Random(2)
    variants = [generate_text(rng, 80) for _ in range(4)]
    for _ in range(150):
        variants.append(apply_random_edits(rng, rng.choice(variants)))
    left = generate_text(rng, 150)
    right = generate_text(rng, 150)
    lines = [
        *variants,
        f"{left} {right}",
        f"{right} {left}",
        "HOME | about us",
        "Home, About Us",
    ]
    texts = [
        "\n".join(
            [
                *rng.choices([*lines, "", "---"], k=2),
                "Everyone's footer.",
                generate_text(rng, 5),
            ]
        )
        for _ in range(400)
    ]
    texts += ["\n".join(lines), "again\n" * 20_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs_df = with_conflicting_columns(table(shuffling_spark, rows))
    actual = remove_duplicate_lines(docs_df, 5, min_similarity).collect()
    expected = brute_force_line_dedup(rows, min_similarity)
    assert to_multiset(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == to_multiset(expected)
    assert {row[2:-1] for row in actual} == {("mine",) * len(CONFLICTING_COLUMNS)}


def mutate_words(rng, line, num_changes):
    words = line.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def test_word_substitution_recall_is_high_across_line_lengths(spark):
    # Each synthetic line is followed by a copy with some words replaced.
    rng = random.Random(3)
    scenarios = [(3, 1), (5, 1), (10, 1), (20, 1), (60, 1), (150, 1), (20, 3), (60, 9)]
    cases = [
        (scenario, generate_text(rng, scenario[0]))
        for scenario in scenarios
        for _ in range(300)
    ]
    cases = [
        (scenario, line, mutate_words(rng, line, scenario[1]))
        for scenario, line in cases
    ]
    docs_df = table(
        spark, [(doc_id, f"{a}\n{b}") for doc_id, (_, a, b) in enumerate(cases)]
    )
    removed = {
        row.doc_id: row.removed_lines
        for row in remove_duplicate_lines(docs_df).collect()
    }
    hits_by_scenario = {scenario: [] for scenario in scenarios}
    for doc_id, (scenario, a, b) in enumerate(cases):
        if are_similar(a, b, 0.8):
            hits_by_scenario[scenario].append(removed[doc_id] == [1])
        else:
            assert removed[doc_id] == []
    recall = {
        scenario: sum(hits) / len(hits) for scenario, hits in hits_by_scenario.items()
    }
    assert min(recall.values()) >= 0.98, recall


def test_finds_near_duplicates_among_distinct_lines_with_common_prefix(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 20)
    lines = [f"{passage} {generate_text(rng, 16)}" for _ in range(30)]
    rows = [
        *enumerate(
            [passage, *lines, *(mutate_words(rng, line, 1) for line in lines * 2)]
        )
    ]
    actual = remove_duplicate_lines(table(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows, 0.8))


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 0.97])
def test_pair_screen_is_exact_for_small_alphabet(min_similarity):
    rng = random.Random(5)
    passage = "".join(rng.choices("abc ", k=128))
    fragments = ["".join(rng.choices("abc ", k=rng.randrange(90))) for _ in range(60)]
    texts = [passage, *fragments[:20], *(passage + x for x in fragments[20:40])]
    texts += [x + passage for x in fragments[40:]]
    pairs = list(combinations(range(len(texts)), 2))
    actual = PairScreen(texts, min_similarity).passing(*np.array(pairs).T)
    expected = [
        (a, b) for a, b in pairs if are_similar(texts[a], texts[b], min_similarity)
    ]
    assert [tuple(sorted(pair)) for pair in zip(*actual)] == expected


def test_deduplicates_skewed_bucket_without_materializing_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    pair_counts = []
    materialize = documents.materialize
    passage = generate_text(rng, 20)
    rows = [
        (doc_id, f"{generate_text(rng, rng.randrange(5, 13))} {passage}")
        for doc_id in range(160)
    ]

    def materialize_spy(df):
        materialized_df = materialize(df)
        if df.columns[:2] == ["a", "b"]:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(documents, "materialize", materialize_spy)
    monkeypatch.setattr(crowds, "BLOCK_WEIGHT", 12_000)
    monkeypatch.setattr(crowds, "PASS_WEIGHT", 2_000_000)
    actual = remove_duplicate_lines(table(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows, 0.8))
    assert max(pair_counts) < 10 * len(rows)


def test_small_tiles_share_one_pair_screen_without_cross_tile_edges(monkeypatch):
    rng, screens = random.Random(8), []

    def pair_screen_spy(*args):
        screens.append(PairScreen(*args))
        return screens[-1]

    monkeypatch.setattr(crowds, "PairScreen", pair_screen_spy)
    line = generate_text(rng, 20)
    texts = [
        text
        for _ in range(30)
        for text in (line, apply_random_edits(rng, line), generate_text(rng, 20))
    ]
    line_ids = np.arange(90)
    earlier = pa.array([[]] * 90, pa.list_(pa.int64()))
    columns = {
        "text": texts,
        "group": line_ids,
        "bucket": line_ids // 3,
        "earlier": earlier,
    }
    batch = pa.record_batch(columns | dict.fromkeys(["block", "low", "high"], [0] * 90))
    edges = crowds._find_tile_edges(
        batch, pa.Array.to_pylist, lambda _, a, b: a != b, 0.8
    )
    assert sorted(map(sorted, edges)) == [
        [first, first + 1] for first in range(0, 90, 3)
    ]
    assert len(screens) == 1


def test_buckets_group_lines_matching_on_two_adjacent_minhashes(spark):
    rng = random.Random(9)
    num_hashes = gram_samples.NUM_MINHASHES
    expected = defaultdict(list)
    rows = [
        (node, rng.choices(range(-9, 9), k=num_hashes * rng.randint(1, 4)))
        for node in range(200)
    ]
    for node, minhashes in rows:
        for i, minhash in enumerate(minhashes):
            expected[
                i, minhash, minhashes[i - i % num_hashes + (i + 1) % num_hashes]
            ].append(node)
    lines_df = spark.createDataFrame(rows, "node long, samples array<short>")
    actual = defaultdict(list)
    for bucket, node in sorted(
        gram_samples.find_shared_buckets(lines_df, "node").collect()
    ):
        actual[bucket].append(node)
    assert to_multiset(actual.values()) == to_multiset(
        nodes for nodes in expected.values() if len(nodes) > 1
    )


def test_skewed_bucket_entries_are_packed_into_one_balanced_payload_per_shard():
    minhashes = pa.array(
        [[7] * gram_samples.NUM_MINHASHES] * 4000, pa.list_(pa.int16())
    )
    batch = pa.record_batch({"name": np.arange(4000), "samples": minhashes})
    (packed_batch,) = gram_samples._pack_entries_by_shard(0, 50, iter([batch]))
    sizes = [len(payload) for payload in packed_batch["entries"].to_pylist()]
    assert len(sizes) == 50 and max(sizes) < 2 * min(sizes)


def test_only_removed_line_numbers_remain_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    line = generate_text(random.Random(7), 30)
    deduped_df = remove_duplicate_lines(table(spark, [(1, line), (2, f"{line} more")]))
    (remaining_dir,) = {file.parent for file in tmp_path.rglob("*.parquet")}
    assert [
        row.removed for row in spark.read.parquet(str(remaining_dir)).collect()
    ] == [[0]]
    assert to_multiset(deduped_df.collect()) == to_multiset(
        [(1, line, []), (2, "", [0])]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(table(spark, [])).collect() == []
