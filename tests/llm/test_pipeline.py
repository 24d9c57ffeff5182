"""Test the corpus pipeline stage by stage, with one synthetic case targeting each stage."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.documents import stored

COLUMNS = "doc_id text lang source"
BENCHMARK_QUESTION = (
    "which of the two rivers that meet at the old mill is the longer one"
)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(1, BENCHMARK_QUESTION)], "item_id text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    rng = random.Random(0)
    texts = {
        doc_id: f"{generate_text(rng, 60)}.\n{generate_text(rng, 30)}."
        for doc_id in range(20)
    }
    texts[20] = generate_text(rng, 20_000)
    texts[30] = "12 345"
    texts[31] = texts[1]
    texts[32] = texts[2].replace("\n", " ").replace(" ", "\n", 1)
    texts[33] = (
        f"{generate_text(rng, 40)} {BENCHMARK_QUESTION.title()}? {generate_text(rng, 40)}"
    )
    texts[34] = f"{texts[3]}\nSomething of its own."
    rows = [(doc_id, text, "xx", "web") for doc_id, text in texts.items()]
    docs_df = table(
        spark, rows + [(*row, None, None) for row in EDGE_CASE_ROWS], COLUMNS
    )
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )

    remaining_ids, dropped_by_stage = set(texts), {}
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, stored(stage(spark, docs_df, folder))
        ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        remaining_ids, dropped_by_stage[name] = remaining_ids & ids, remaining_ids - ids
        assert name == "best_fit_packing" or docs_df.dtypes == stage_input_df.dtypes
    assert list(dropped_by_stage.values()) == [{30}, {31}, {32}, {33}, set()]
    deduped_doc = stage_input_df.filter("doc_id = 34").first()
    assert (deduped_doc.text, deduped_doc.n_chars, deduped_doc.row) == (
        "Something of its own.",
        21,
        "mine",
    )
    assert stage_input_df.filter("doc_id = 9006").count() == 1


def test_empty_corpus_returns_no_sequences(spark, folder):
    table(spark, [], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
