"""Test the CRF against brute-force enumeration, and language identification on unseen text."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import crf
from tillhouse.llm.documents import read_table
from tillhouse.llm.language import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tillhouse.llm.queries import document_languages

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"north": "aeikrstö", "south": "aeilmnoñ", "east": "аеиклмно"}
LABELLED_COLUMNS = "doc_id text lang"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = rng.choices(list(ALPHABETS), weights=(6, 1, 1), k=300)
    rows = [
        (doc_id, generate_text(rng, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    rows += [(None, None, "none"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_COLUMNS)), steps=80
    )


def test_crf_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    expected_pairs = np.zeros((3, 3))
    for chain in np.split(np.arange(8), np.cumsum(lengths)[:-1]):
        paths = [np.array(path, int) for path in product(range(3), repeat=len(chain))]
        weights = np.exp(
            [scores[chain, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[chain, path] += probability
            np.add.at(expected_pairs, (path[:-1], path[1:]), probability)
    assert crf.forward_backward(scores, lengths, transitions)[0] == pytest.approx(
        marginals
    )
    _, transition_grad = crf.compute_gradients(
        scores, lengths, transitions, np.zeros(8, int)
    )
    assert transition_grad == pytest.approx(np.diag([5, 0, 0]) - expected_pairs)


def test_code_switched_text_is_segmented_at_language_boundaries(spark, model):
    rng = random.Random(1)
    word_counts = {"south": 30, "north": 12, "east": 8}
    segments = {
        lang: generate_text(rng, n_words, ALPHABETS[lang])
        for lang, n_words in word_counts.items()
    }
    (row,) = with_language(
        table(spark, [(1, "🙂 " + ", ".join(segments.values()))]), model
    ).collect()
    actual = {
        span.lang: row.text[span.start : span.start + span.length]
        for span in row.lang_spans
    }
    assert actual == segments
    assert (row.lang_pred, row.score) == ("south", pytest.approx(0.6, abs=0.03))
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_edge_case_rows_get_known_language_unless_they_have_no_letters(spark, model):
    long_text = generate_text(random.Random(2), 60_000, ALPHABETS["east"])
    rows = [
        *EDGE_CASE_ROWS,
        (1, "❤️ 5"),
        (2, f"{generate_text(random.Random(3), 500, 'aeikrstö')} {long_text}"),
    ]
    actual = with_language(
        with_conflicting_columns(table(spark, rows)), model
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(rows)
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (ALPHABETS if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    assert [row.lang_pred for row in actual if row.doc_id == 2] == ["east"]


def test_texts_without_dominant_language_are_dropped(spark, model):
    texts = [
        generate_text(random.Random(4), 30, alphabet) for alphabet in ALPHABETS.values()
    ]
    docs = table(spark, [(1, texts[0]), (2, " ".join(texts)), (3, "42"), (4, None)])
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]


def test_handles_empty_input_and_zero_or_one_language(spark, model):
    docs = table(spark, [(1, "word", None), (2, "7", "digits")], LABELLED_COLUMNS)
    assert with_language(table(spark, []), model).collect() == []
    empty_model = fit_language_model(docs)
    assert [row.lang_pred for row in with_language(docs, empty_model).collect()] == [
        "und",
        "und",
    ]
    assert filter_by_language_score(docs, empty_model).count() == 1
    monolingual_model = fit_language_model(docs.withColumn("lang", F.lit("only")))
    assert [
        row.lang_pred for row in with_language(docs, monolingual_model).collect()
    ] == ["only", "und"]


def test_duplicates_do_not_shrink_per_language_training_sample(spark):
    rng = random.Random(5)
    labels = ["north"] * 200 + ["south"] * 40
    rows = [
        (doc_id, generate_text(rng, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    baseline_model, skewed_model = (
        fit_language_model(
            table(spark, train_rows, LABELLED_COLUMNS),
            passages_per_language=50,
            steps=20,
        )
        for train_rows in (rows, rows + rows[-1:] * 20_000)
    )
    assert skewed_model.languages == ["north", "south"]
    assert skewed_model.lexicon == baseline_model.lexicon
    assert np.array_equal(skewed_model.weights, baseline_model.weights)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = read_table(spark, medium_data, "documents")
    predictions_df = document_languages(spark, medium_data)
    eval_df = predictions_df.join(docs, "doc_id")
    assert (
        eval_df.filter("held_out").agg(F.expr("avg(int(lang = lang_pred))")).first()[0]
        > 0.96
    )
    mislabelled_df = eval_df.withColumn(
        "lang", F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.select(docs.columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_df = document_languages(spark, str(tmp_path))
    assert to_multiset(rerun_df.drop("score").collect()) == to_multiset(
        predictions_df.drop("score").collect()
    )
