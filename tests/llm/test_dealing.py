"""Data skew tests: a heavily duplicated synthetic row must not overload a task or lose copies."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, table
from tests.llm.test_repeats import brute_force_remove_repeats
from tillhouse.llm.dealing import partition_texts, explode_copies
from tillhouse.llm.packing import SequenceCapacity, pack_documents
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.revisits import pages_to_captures, write_deduplicated
from tillhouse.llm.tokenizer import Tokenizer
from tillhouse.llm.warc import read_records


def test_explode_copies_numbers_copies_sequentially(shuffling_spark):
    sizes = [1, 4096, 4097, 10_000]
    counts_df = table(shuffling_spark, [(size,) for size in sizes], "copies")
    actual = explode_copies(counts_df.selectExpr("copies AS size", "copies")).collect()
    assert to_multiset(actual) == to_multiset(
        (size, i + 1) for size in sizes for i in range(size)
    )


def test_partitions_are_balanced_and_independent_of_input_partitioning(shuffling_spark):
    rows = [(None, "")] * 6000 + [(doc_id, "own") for doc_id in range(3000)]
    texts_df = table(shuffling_spark, rows)
    (first_df, n_partitions), (second_df, _) = (
        partition_texts(df, "part", F.lit(1), 1000)
        for df in (texts_df, texts_df.repartition(5))
    )
    partitioned_rows = first_df.collect()
    assert to_multiset(partitioned_rows) == to_multiset(second_df.collect())
    assert to_multiset(row[:2] for row in partitioned_rows) == to_multiset(rows)
    partition_sizes = Counter(row.part for row in partitioned_rows)
    assert (
        len(partition_sizes) == n_partitions == 10
        and max(partition_sizes.values()) <= 1000
    )


def test_remove_repeats_matches_brute_force_on_skewed_input(shuffling_spark):
    rng = random.Random(0)
    boilerplate = generate_text(rng, 15)
    rows = [
        (1, boilerplate),
        *[(None, f"{generate_text(rng, 12)} {boilerplate}")] * 700,
        *EDGE_CASE_ROWS,
    ]
    actual_df = remove_repeats(table(shuffling_spark, rows), 50, block_bytes=30_000)
    assert to_multiset(actual_df.collect()) == to_multiset(
        brute_force_remove_repeats(rows, 50)
    )


def test_packing_distributes_duplicates_across_pools(shuffling_spark):
    docs = table(shuffling_spark, [(7, "the same")] * 1000 + [(8, None)])
    tokenizer = Tokenizer.load("word_bpe_49k.json", wordwise=True)
    chunks = pack_documents(
        docs, tokenizer, 1, SequenceCapacity(tokens=30), pool_bytes=110_000
    ).collect()
    assert Counter((chunk.doc_id, chunk.length) for chunk in chunks) == {
        (7, 3): 1000,
        (8, 1): 1,
    }
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == 1001
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) <= 201


def test_duplicates_are_balanced_across_archives_and_share_one_response(
    shuffling_spark, tmp_path
):
    rows = [(7, "https://a.example/", "again")] * 2000 + [
        (3, None, "again"),
        (9, None, "own"),
    ]
    pages_df = table(shuffling_spark, rows, "page_id url html")
    output_dir = tmp_path / "out"
    captures_df = pages_to_captures(pages_df, "2025-01-01T00:00:00Z")
    write_deduplicated(captures_df, str(output_dir), archive_bytes=250_000)
    records = read_records(shuffling_spark, str(output_dir)).collect()
    responses = {row.page_id: row for row in records if row.record_type == "response"}
    assert {page_id: row.payload for page_id, row in responses.items()} == {
        7: b"again",
        9: b"own",
    }
    assert Counter(row.refers_to for row in records) == {
        responses[7].record_id: 2000,
        None: 2,
    }
    assert len({row.record_id for row in records}) == len(rows)
    file_sizes = [path.stat().st_size for path in output_dir.glob("*.warc.gz")]
    assert len(file_sizes) == 5 and max(file_sizes) < 1.5 * min(file_sizes)
