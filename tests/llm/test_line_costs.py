"""Test that line similarity search avoids needless work and stays exact. All text is synthetic."""

import gc
import random
from itertools import combinations
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import to_multiset, generate_text, table
from tests.llm.test_lines import brute_force_line_dedup, reference_levenshtein
from tillhouse.llm import documents, edit_distance, hamming, lines
from tillhouse.llm.edit_distance import are_similar, levenshtein


@pytest.mark.parametrize("columns", [1, 7, 64])
def test_bounded_levenshtein_is_exact_up_to_limit(monkeypatch, columns):
    monkeypatch.setattr(edit_distance, "_COLUMNS_AT_ONCE", columns)
    rng = random.Random(0)
    for _ in range(100):
        a = b = "".join(rng.choices("abc漢", k=rng.randrange(150)))
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(b) + 1)
            b = (
                b[:pos]
                + rng.choice(["", "a", "x" * 12])
                + b[pos + rng.choice([0, 1, 12]) :]
            )
        distance = reference_levenshtein(a, b)
        for limit in 0, distance // 2, max(distance - 1, 0), distance, distance + 1:
            assert min(levenshtein(a, b, limit), limit + 1) == min(distance, limit + 1)


def test_long_dissimilar_strings_skip_most_of_edit_distance_matrix(monkeypatch):
    cell_counts = []
    original_fn = edit_distance._through_columns

    def counting_wrapper(
        columns, match_masks, positive_deltas, negative_deltas, n_rows
    ):
        cell_counts.append(len(columns) * n_rows)
        return original_fn(
            columns, match_masks, positive_deltas, negative_deltas, n_rows
        )

    monkeypatch.setattr(edit_distance, "_through_columns", counting_wrapper)
    a, b = (generate_text(random.Random(seed), 2000)[:4000] for seed in (1, 2))
    assert not are_similar(a, b, 0.8)
    assert 0 < sum(cell_counts) < len(a) * len(b) / 10


def test_pairwise_comparison_is_batched_across_bucket_sizes():
    sizes = np.random.default_rng(3).permutation(32) + 1
    starts = np.cumsum(sizes) - sizes
    values = np.arange(sizes.sum(), dtype=np.uint64)
    batches = list(hamming._compare_pairwise(values, starts, sizes, 3))
    buckets = (range(start, start + size) for start, size in zip(starts, sizes))
    pairs = (pair for bucket in buckets for pair in combinations(bucket, 2))
    actual = [pair for a, b in batches for pair in zip(a.tolist(), b.tolist())]
    assert sorted(actual) == [(a, b) for a, b in pairs if (a ^ b).bit_count() <= 3]
    assert len(batches) < 32


def test_worker_gc_freezes_modules_but_tracks_new_objects(request):
    request.addfinalizer(gc.unfreeze)
    batch = pa.record_batch({"doc_rank": [1], "text_hash": [2], "text": ["some words"]})
    list(lines._extract_occurrences(iter([batch])))
    new_object = []
    list(lines._extract_occurrences(iter([batch])))
    tracked_ids = {*map(id, gc.get_objects())}
    assert id(vars(lines)) not in tracked_ids and id(new_object) in tracked_ids


def test_line_dedup_disables_dictionary_encoding_and_restores_config(
    spark, monkeypatch
):
    encodings = set()
    materialize = documents.materialize

    def materialize_spy(df):
        materialized_df = materialize(df)
        for file in materialized_df.inputFiles():
            for row_group in pq.read_metadata(urlparse(file).path).to_dict()[
                "row_groups"
            ]:
                encodings.update(
                    *(column["encodings"] for column in row_group["columns"])
                )
        return materialized_df

    rows = [(doc_id, "a common line\nanother one") for doc_id in range(200)]
    docs = documents.stored(table(spark, rows))
    monkeypatch.setattr(documents, "materialize", materialize_spy)
    original_conf = spark.conf.getAll
    assert to_multiset(lines.remove_duplicate_lines(docs).collect()) == to_multiset(
        brute_force_line_dedup(rows, 0.8)
    )
    assert encodings and not any("DICTIONARY" in encoding for encoding in encodings)
    assert spark.conf.getAll == original_conf


def test_config_is_restored_after_exception(spark):
    session = spark.newSession()
    session.conf.set("own", "kept")
    with pytest.raises(KeyError), documents.configured(
        session, {"own": "a", "new": "b"}
    ):
        assert (session.conf.get("own"), session.conf.get("new")) == ("a", "b")
        raise KeyError
    assert (session.conf.get("own"), session.conf.get("new", None)) == ("kept", None)
