"""Compare winnowing-based decontamination with a brute-force lookup of every word window."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    positions_to_spans,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import drop_contaminated, find_contamination


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[words[start : start + size]]
        yield doc_id, len(words), positions_to_spans(matched_positions), sorted(
            matched_ids - {None}
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    items = list(
        enumerate(
            generate_text(rng, n_words) for n_words in (40, 25, 11, 10, 9, 6, 4, 2)
        )
    )
    items += [
        (20, "ONE"),
        (21, None),
        (22, "..."),
        (None, generate_text(rng, 12)),
        (0, generate_text(rng, 15)),
    ]
    items += [
        (30, items[0][1]),
        (31, "la " * 14),
        (32, " ".join(rng.choices("ab", k=60))),
    ]
    texts = [f"{generate_text(rng, 4)} {items[1][1]}" for _ in range(600)]
    for _ in range(300):
        words = (rng.choice(items)[1] or "").split()
        excerpt = words[rng.choice([0, rng.randrange(20)]) :][
            : rng.choice([9, 10, 11, 30])
        ]
        texts.append(
            f"{generate_text(rng, rng.randrange(9))} {', '.join(excerpt).upper()}"
        )
    texts += [
        "la " * 3000,
        " ".join(rng.choices("ab", k=900)),
        generate_text(rng, 60_000) + texts[0],
    ]
    item_words = items[3][1].split()
    return [
        *enumerate([*texts, " ".join(item_words[:5]), " ".join(item_words[5:])]),
        *EDGE_CASE_ROWS,
    ], items


@pytest.mark.parametrize(
    "gram, filter_bits", [(5, decontamination.MAX_FILTER_BITS), (2, 64)]
)
def test_find_contamination_matches_brute_force(
    shuffling_spark, corpus, monkeypatch, gram, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rows, items = corpus
    benchmark_df = with_conflicting_columns(
        table(shuffling_spark, items, "item_id text")
    )
    actual_df = find_contamination(
        with_conflicting_columns(table(shuffling_spark, rows)), benchmark_df, gram=gram
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_contamination(rows, items)
    )


def test_drop_contaminated_keeps_only_clean_rows(spark, corpus):
    rows, items = corpus
    actual_df = drop_contaminated(
        table(spark, rows), table(spark, items, "item_id text")
    )
    expected = [
        row
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[2]
    ]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_empty_tables(spark):
    benchmark_df, empty_benchmark_df = (
        table(spark, rows, "item_id text") for rows in ([(1, "one")], [])
    )
    assert find_contamination(table(spark, []), benchmark_df).collect() == []
    actual_df = find_contamination(table(spark, EDGE_CASE_ROWS), empty_benchmark_df)
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_contamination(EDGE_CASE_ROWS, [])
    )
