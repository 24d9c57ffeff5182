"""Test repeated passage removal against a brute-force index of all sliding byte windows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    apply_random_edits,
    generate_text,
    doc_sort_key,
    positions_to_spans,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import repeats
from tillhouse.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from tillhouse.llm.repeats import remove_repeats


def brute_force_remove_repeats(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: doc_sort_key(row[0])):
        for offset in range(len(text) - length + 1):
            first_doc_by_window.setdefault(
                text[offset : offset + length], doc_sort_key(doc_id)
            )
    for doc_id, text in rows:
        removed = set()
        for offset in range(len(text) - length + 1):
            if first_doc_by_window[text[offset : offset + length]] < doc_sort_key(
                doc_id
            ):
                removed.update(range(offset, offset + length))
        deduped_text = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        yield doc_id, len(text), positions_to_spans(removed), deduped_text


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 40)
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(symbols, limit):
    text = np.array(symbols, np.uint8)
    cyclic_text = bytes(symbols) * (limit + 1)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [cyclic_text[offset : offset + limit] for offset in suffix_array]
    assert prefixes == sorted(prefixes)
    expected_lcp = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected_lcp


@pytest.mark.parametrize("length", [50, 7])
def test_removes_exactly_the_spans_seen_in_earlier_documents(shuffling_spark, length):
    rng = random.Random(length)
    notice = generate_text(rng, 30)
    phrase = generate_text(rng, 7)
    article = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, 12)} {notice} {generate_text(rng, 12)}"
        for _ in range(300)
    ]
    texts += [
        f"{generate_text(rng, 3, 'ab')} {phrase} {generate_text(rng, 3, 'ab')}"
        for _ in range(300)
    ]
    texts += [apply_random_edits(rng, article, num_edits) for num_edits in range(12)]
    texts += [
        article[:49],
        article[100:150],
        "a" * 3000,
        "a" * 70,
        "é" * 400,
        "xé" + "é" * 30,
    ]
    texts += [
        f"{notice}|" * 200,
        f"{generate_text(rng, 15)}|" * 200,
        generate_text(rng, 40_000) + article,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    deduped_df = remove_repeats(
        with_conflicting_columns(table(shuffling_spark, rows)),
        length,
        block_bytes=100_000,
    )
    assert to_multiset(deduped_df.collect()) == to_multiset(
        brute_force_remove_repeats(rows, length)
    )


def test_matches_do_not_cross_document_boundaries(shuffling_spark):
    text = generate_text(random.Random(1), 20)[:80]
    rows = [
        (doc_id, text[:40] if doc_id % 2 == 0 else text[40:]) for doc_id in range(40)
    ]
    deduped_df = remove_repeats(table(shuffling_spark, [*rows, (99, text)]))
    assert not any(row.spans for row in deduped_df.collect())


def test_passage_in_every_document_does_not_skew_buckets():
    passage = generate_text(random.Random(2), 12)
    ids = list(range(5000))
    columns = {
        "doc_id": ids,
        "doc_rank": ids,
        "text": [passage] * 5000,
        "block": [0] * 5000,
    }
    bucket_weights = repeats._emit_runs(repeats._TextBlock(pa.table(columns)), 50, 20)[
        "weight"
    ].to_numpy()
    assert (
        len(bucket_weights) == 20 and bucket_weights.max() < 1.5 * bucket_weights.mean()
    )


def test_empty_input_returns_no_rows(shuffling_spark):
    assert remove_repeats(table(shuffling_spark, [])).collect() == []
