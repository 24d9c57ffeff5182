"""Every report is the same after the loss of an executor.

A lost executor takes its shuffle files and cached blocks along, and the tasks that run again may
deliver their rows in another order. Both are provoked here, on a made-up corpus.
"""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    apply_random_edits,
    generate_text,
    table,
)
from tillhouse.llm import documents, queries
from tillhouse.llm.secret_scan import find_candidates
from tillhouse.scratch import materialize

ALPHABETS = {"aa": "abcdefghik", "bb": "lmnoprstuv"}


def secret_candidates(spark, folder):
    return find_candidates(
        documents.read_table(spark, folder, "documents"), path_column=None
    )


REPORTS = [
    queries.repeated_passages,
    queries.packed_sequences,
    secret_candidates,
    queries.benchmark_overlap,
    queries.document_quality,
    queries.archived_pages,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.token_counts,
    queries.near_duplicates,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The same tables twice, in different orders and numbers of files."""
    draw, rows = random.Random(0), []
    for lang, letters in ALPHABETS.items():
        lines = [
            f"{generate_text(draw, 80, letters)} key={letters}{number}."
            for number in range(8)
        ]
        lines += [apply_random_edits(draw, line) for line in lines]
        texts = ["\n".join(draw.choices(lines, k=2)) for _ in range(30)]
        rows += [
            (draw.randrange(1000), text, lang) for text in draw.choices(texts, k=60)
        ]
    docs = table(
        spark, rows + [(*row, None) for row in EDGE_CASE_ROWS], "doc_id text lang"
    )
    tables = {
        "documents": docs,
        "pages": docs.toDF("page_id", "html", "url"),
        "benchmark": table(spark, list(enumerate(lines[:3])), "item_id text"),
    }
    plain, mixed = (str(tmp_path_factory.mktemp(name)) for name in ("plain", "mixed"))
    for name, content in tables.items():
        content.write.parquet(f"{plain}/{name}.parquet")
        shuffle_rows(content).write.parquet(f"{mixed}/{name}.parquet")
    return plain, mixed


def shuffle_rows(rows):
    return rows.repartition(3).sortWithinPartitions(F.rand(1))


def simulate_executor_loss(spark):
    """Forget all shuffle files and cached blocks of a local session's one executor."""
    executor = spark._jvm.org.apache.spark.SparkEnv.get()
    executor.mapOutputTracker().removeOutputsOnExecutor(executor.executorId())
    for cached in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached.unpersist(True)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_lost_files_and_reordered_rows_change_nothing(
    spark, folders, monkeypatch, report
):
    plain, mixed = folders
    expected = to_multiset(report(spark, plain).collect())

    def store_then_lose(rows):
        step = materialize(shuffle_rows(rows))
        simulate_executor_loss(spark)
        return step

    monkeypatch.setattr(documents, "materialize", store_then_lose)
    disturbed = report(spark, mixed)
    assert expected and to_multiset(disturbed.collect()) == expected
    simulate_executor_loss(spark)
    assert to_multiset(disturbed.collect()) == expected
