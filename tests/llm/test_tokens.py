"""Test tokenization, token counts and sequence packing against the tokenizer libraries."""

import math
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.packing import SequenceCapacity, best_fit, pack_documents
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizer import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def load_reference_encoder(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECES])
def test_token_ids_match_reference_encoder(name):
    rng = random.Random(0)
    parts = [" ", " ", " ", "\n", "\t", " ", "　", "\u0085", "́", "'s", "'", "a", "The"]
    parts += [
        "é",
        "Σ",
        "東",
        "🙂",
        "12",
        "!",
        "<|endoftext|>",
        "<|startoftext|>",
        "\x00",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    ids, counts = Tokenizer.load(name, wordwise=name != PIECES).encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == list(map(load_reference_encoder(name), texts))


def test_counts_every_row_and_encodes_each_text_once(shuffling_spark, tmp_path):
    rng = random.Random(1)
    encode = load_reference_encoder(BYTE_BPE)
    cache_dir = str(tmp_path)
    tokenizer = Tokenizer.load(BYTE_BPE, wordwise=True)
    rows = [(doc_id, "a common text") for doc_id in range(900)] + EDGE_CASE_ROWS
    rows.append((1000, generate_text(rng, 30_000)))

    def compute_expected(rows, cached):
        texts = [(doc_id, text or "") for doc_id, text in rows]
        return to_multiset(
            (doc_id, len(text.encode()), len(encode(text)), cached)
            for doc_id, text in texts
        )

    first_run_df = count_tokens(
        with_conflicting_columns(table(shuffling_spark, rows)), tokenizer, cache_dir
    )
    assert to_multiset(first_run_df.collect()) == compute_expected(rows, cached=False)
    new_rows = [(2000, "new"), (2001, "new")]
    second_run_df = count_tokens(
        table(shuffling_spark, rows + new_rows), tokenizer, cache_dir
    )
    assert to_multiset(second_run_df.collect()) == compute_expected(
        rows, cached=True
    ) + compute_expected(new_rows, cached=False)
    assert shuffling_spark.read.parquet(cache_dir).count() == len(
        {row[1] or "" for row in rows + new_rows}
    )


def test_cache_isolates_tokenizers_and_tolerates_duplicate_entries(spark, tmp_path):
    docs_df = table(spark, [(1, "Two\r\nlines"), (2, "Two\nlines")])
    cache_dir = str(tmp_path)

    def collect_token_counts(name):
        def normalize_newlines(text):
            return F.replace(text, F.lit("\r\n"), F.lit("\n"))

        counts_df = count_tokens(
            docs_df, Tokenizer.load(name), cache_dir, normalize_newlines
        )
        return [tuple(row) for row in counts_df.select("n_tokens", "cached").collect()]

    n_tokens = len(load_reference_encoder(PIECES)("Two\nlines"))
    assert collect_token_counts(PIECES) == [(n_tokens, False)] * 2
    assert collect_token_counts(WORD_BPE) == [(2, False)] * 2
    spark.read.parquet(cache_dir).write.mode("append").partitionBy("tokenizer").parquet(
        cache_dir
    )
    assert collect_token_counts(PIECES) == [(n_tokens, True)] * 2


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_all_capacity_limits(rule):
    lengths = np.random.default_rng(0).integers(1, 101, 600)
    capacity = SequenceCapacity(tokens=100, documents=3, attention=4000, rule=rule)
    seq_ids, offsets = best_fit(lengths, capacity)
    for seq_id in set(seq_ids):
        packed_lengths = lengths[seq_ids == seq_id][
            np.argsort(offsets[seq_ids == seq_id])
        ]
        assert sorted(offsets[seq_ids == seq_id]) == list(
            np.cumsum(packed_lengths) - packed_lengths
        )
        assert packed_lengths.sum() <= 100 and len(packed_lengths) <= 3
        assert (packed_lengths**2).sum() <= 4000 or len(packed_lengths) == 1


def test_rule_and_weights_determine_sequence_assignment():
    lengths = np.array([70, 45, 40, 10])

    def get_last_assignment(**kwargs):
        return best_fit(lengths, SequenceCapacity(tokens=100, **kwargs))[0][-1]

    assert get_last_assignment(rule="norm") == 1
    assert get_last_assignment(rule="dot") == 0
    assert get_last_assignment(rule="norm", weights=(0, 0, 1)) == 0


def test_packing_round_trips_with_near_optimal_sequence_count(shuffling_spark):
    rng = random.Random(2)
    encode = load_reference_encoder(WORD_BPE)
    rows = [
        (doc_id, generate_text(rng, int(rng.expovariate(1 / 25))))
        for doc_id in range(900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1000, generate_text(rng, 5000)),
        (1001, "a " * 255),
        (1002, "a " * 256),
    ]
    docs_df = with_conflicting_columns(table(shuffling_spark, rows))
    tokenizer = Tokenizer.load(WORD_BPE, wordwise=True)
    chunks = pack_documents(
        docs_df, tokenizer, 1, SequenceCapacity(tokens=256), pool_bytes=200_000
    ).collect()

    encoded = [(doc_id, encode(text or "") + [1]) for doc_id, text in rows]
    assert to_multiset(
        (c.doc_id, c.piece, c.start, np.frombuffer(c.token_ids, "<u4").tolist())
        for c in chunks
    ) == to_multiset(
        (doc_id, start // 256, start, ids[start : start + 256])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 256)
    )
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert max(seq_lengths.values()) <= 256
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 256) + 3


def test_empty_input_returns_no_rows(spark):
    tokenizer = Tokenizer.load(WORD_BPE)
    assert pack_documents(table(spark, []), tokenizer, 1).collect() == []
    assert count_tokens(table(spark, []), tokenizer).collect() == []
